"""Star schema jobs over the valid games in ``games_raw``.

Jobs that update stored tables run an initial load if the tables are missing from the output directory.
Query jobs are read-only: given an output directory they read the star schema there, including all
appends and upserts since the initial load. Otherwise they read the raw games.
Top-N queries break ties by ascending name, code or id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rookery.plans.games import model
from rookery.plans.games.model import PLAYER_ID_COLUMNS, RATING_COLUMNS
from rookery.plans.star import (
    build,
    exports,
    feed,
    load,
    normalize,
    questions,
    refresh,
    screening,
    user_sql,
)
from rookery.plans.star.schema import (
    OPENINGS,
    PLAYERS,
    open_existing_star,
    find_games,
    open_star,
)
from rookery.runtime import resolve_output_dir
from rookery.sources.csv_files import export_csv
from rookery.sources.database import Database
from rookery.sources.inputs import read_input, read_lines


def _read_raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "games_raw")


def _read_valid_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.valid_rows(_read_raw_games(spark, data_dir))


def _games(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return model.valid_games(_read_raw_games(spark, data_dir), *columns)


def _build_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.build_players(
        _games(spark, data_dir, *PLAYER_ID_COLUMNS, *RATING_COLUMNS)
    )


def _get_or_load_star(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Database:
    """Open the star schema in the output directory, loading it from the raw games if it doesn't exist."""
    star = open_star(spark, resolve_output_dir(spark, output_dir))
    if not star.exists():
        load.store_star(star, _read_valid_games(spark, data_dir))
    return star


def _query_stored_star(spark: SparkSession, path: str, query_name: str) -> DataFrame:
    return questions.get_standard_queries(open_existing_star(spark, path))[query_name]()


def star_build_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a validated star schema, all standard query results and both exports from ``games_csv``.

    Writes ``players``, ``openings`` and ``games``, one table per standard query under ``answers``,
    the CSV exports ``game_ranks`` and ``features``, and a ``quarantine`` table of malformed,
    invalid and duplicate lines. Returns a row count and a control total per output, for
    reconciliation between runs.
    """
    return build.build_from_lines(
        read_lines(spark, data_dir, "games_csv"), resolve_output_dir(spark, output_dir)
    )


def star_schema_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and write players, openings and games, quarantine invalid rows, and return the games.

    No table is overwritten until all three have the expected row count and satisfy their key, not-null
    and check constraints. Invalid games go to ``games_quarantine``, with the rules they violate.
    """
    return load.load_star(
        _read_raw_games(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).read("games")


def players_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and write only the players dimension.

    ``last_rating`` comes from the player's latest game as Black, or as White if they never played Black.
    ``total_games`` counts both colours.
    """
    database = Database(spark, resolve_output_dir(spark, output_dir), [PLAYERS])
    return database.write("players", _build_players(spark, data_dir))


def openings_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and write only the openings dimension.

    An opening code can appear under several names, so the names from its first game are used.
    """
    database = Database(spark, resolve_output_dir(spark, output_dir), [OPENINGS])
    return database.write(
        "openings", normalize.build_openings(_read_valid_games(spark, data_dir))
    )


def star_schema_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count violations of each constraint in the stored star schema, e.g. from writes that bypassed validation.

    Expected row counts are derived from the validated writes. With ``strict``, any violation raises an error.
    The star schema in the output directory is not modified. If no directory is given, a trial load is audited.
    """
    star = (
        open_existing_star(spark, output_dir)
        if output_dir
        else _get_or_load_star(spark, data_dir, None)
    )
    return load.audit_star(star, star.checked_sizes(), strict)


def player_games_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    player: str = "ladder_bot",
) -> DataFrame:
    """Look up a player's games as White in the games table, loading the table first if it doesn't exist."""
    star = open_star(spark, resolve_output_dir(spark, output_dir))
    if not star.tables["games"].exists():
        valid = _read_valid_games(spark, data_dir)
        star.stage("games", valid, profile=valid, has_copies=True).publish()
    return find_games(star.tables["games"], white_id=player)


def feed_batch_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append ``game_feed`` to the games table, accepting or rejecting each batch atomically.

    Batches are evaluated in id order. A batch is rejected as invalid if a delivery violates a constraint,
    as orphan if a player or opening is unknown, and as duplicate if a game already exists or appears
    twice. Returns each batch's outcome, which is also persisted in ``batch_outcomes``.
    """
    return feed.append_batches(
        _get_or_load_star(spark, data_dir, output_dir),
        read_input(spark, data_dir, "game_feed"),
    )


def games_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected games from ``game_feed`` into the games table.

    A game's latest valid delivery with known players and opening replaces the entire row. Invalid and
    orphan deliveries go to ``feed_quarantine``. Returns the merged table, with each game marked inserted,
    updated or unchanged.
    """
    return feed.upsert_games(
        _get_or_load_star(spark, data_dir, output_dir),
        read_input(spark, data_dir, "game_feed"),
    )


def players_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update players with new games from ``game_feed``, matching the result of a full rebuild.

    Only players with new games are rewritten, after which ``games_upsert`` accepts their games.
    The source game of each last rating is tracked under ``tallies``.
    """
    valid = _read_valid_games(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    database = Database(spark, root, [PLAYERS])
    aggregates_db = Database(spark, f"{root}/tallies", [feed.PLAYER_AGGREGATES])
    if not aggregates_db.exists():
        aggregates_db.stage(
            "players",
            normalize.build_player_aggregates(
                model.deduplicate_games(valid, *PLAYER_ID_COLUMNS, *RATING_COLUMNS)
            ),
        ).publish()
    if not database.exists():
        database.write("players", aggregates_db.read("players"))
    feed.merge_players(
        database, aggregates_db, valid, read_input(spark, data_dir, "game_feed")
    )
    new_game_counts = (
        aggregates_db.read("players")
        .filter(col("new_games") > 0)
        .select("username", "new_games")
    )
    players = (
        database.read("players")
        .join(new_game_counts, "username", "left")
        .fillna(0, "new_games")
    )
    return players.withColumn("is_new", col("new_games") == col("total_games"))


def star_refresh_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored games, players and both CSV exports from ``game_feed``, keeping them consistent.

    A game's latest valid delivery with a known opening replaces the entire row, and may add new players.
    Players with no remaining games are deleted. Returns the total, inserted, updated and deleted row
    counts for each output. The raw games are only needed for the initial load.
    """
    return refresh.refresh_star(
        _get_or_load_star(spark, data_dir, output_dir),
        read_input(spark, data_dir, "game_feed"),
    )


def stored_star_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merge: bool = True,
) -> DataFrame:
    """Run all fourteen standard queries on the stored star schema, and return each result row as text.

    With ``merge``, ``game_feed`` is upserted first. Otherwise only the star schema in the output directory is read.
    """
    root = resolve_output_dir(spark, output_dir)
    if merge:
        games_upsert(spark, data_dir, root)
    return questions.run_standard_queries(open_existing_star(spark, root))


def game_id_conflict_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Union ``games_raw`` and ``game_feed``, and separate duplicates from conflicting records that share an id.

    Non-conflicting games are deduplicated into ``screened_games``. All records with a conflicting or missing id go
    to ``screen_quarantine``. With ``strict``, duplicates and conflicts raise an error and nothing is written.
    """
    sources = {
        name: read_input(spark, data_dir, name) for name in ("games_raw", "game_feed")
    }
    return screening.validate_and_store_games(
        sources, resolve_output_dir(spark, output_dir), strict
    )


def players_append_defaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append ``player_registry`` accounts with no games to the players table, and return the inserted rows.

    ``total_games`` defaults to 0. The rating has no default, so accounts without one
    go to ``accounts_quarantine``.
    """
    database = Database(spark, resolve_output_dir(spark, output_dir), [PLAYERS])
    if not database.exists():
        database.write("players", _build_players(spark, data_dir))
    return feed.append_accounts(
        database, read_input(spark, data_dir, "player_registry")
    )


def feature_table_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each game's features and winner as CSV for model training.

    Two features leak future information: ``white_experience`` counts all of the player's games as White,
    including later ones, and ``turns`` is only known after the game. The ``features`` export is therefore
    suited to explaining results rather than forecasting them.
    """
    return export_csv(
        exports.build_features_from_raw(_read_raw_games(spark, data_dir)),
        f"{resolve_output_dir(spark, output_dir)}/features",
    )


def game_ranks_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each White player's games by length, and export all games as sorted CSV.

    The ``game_ranks`` files are globally sorted by player, rank and game. The first rows are
    logged as a preview.
    """
    raw = _read_raw_games(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/game_ranks"
    return exports.export_game_ranks(model.valid_rows(raw), path, profile=raw)


def star_sql_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = user_sql.ACTIVE_PLAYER_REPERTOIRES_SQL,
) -> DataFrame:
    """Run SQL over ``games``, ``players`` and ``openings``. The default query returns active players' repertoires.

    Given an output directory, the query reads the star schema stored there. Otherwise the three
    tables are derived from the raw games for this run.
    """
    if output_dir:
        star = open_existing_star(spark, output_dir)
        return user_sql.run_query(
            spark, sql, **{name: star.read(name) for name in star.specs}
        )
    return user_sql.run_query(
        spark, sql, **normalize.build_temp_star(_read_valid_games(spark, data_dir))
    )


def game_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the total and rated game counts."""
    if output_dir:
        return _query_stored_star(spark, output_dir, "game_totals")
    return questions.game_totals(_games(spark, data_dir, "rated"))


def winner_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the shares of White wins, Black wins and draws."""
    if output_dir:
        return _query_stored_star(spark, output_dir, "winner_shares")
    return questions.winner_shares(_games(spark, data_dir, "winner"))


def victory_status_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize games and their lengths by victory status."""
    if output_dir:
        return _query_stored_star(spark, output_dir, "victory_status_summary")
    return questions.victory_status_summary(
        _games(spark, data_dir, "victory_status", "turns")
    )


def longest_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten games with the most turns."""
    if output_dir:
        return _query_stored_star(spark, output_dir, "longest_games")
    return questions.longest_games(_games(spark, data_dir, "winner", "turns"))


def most_played_openings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five most played opening codes, labelled by name.

    The name comes from the code's first game, while the total includes its games under any name.
    """
    if output_dir:
        return _query_stored_star(spark, output_dir, "most_played_openings")
    valid = _read_valid_games(spark, data_dir)
    return questions.most_played_openings(
        model.deduplicate_games(valid, "opening_code"), normalize.build_openings(valid)
    )


def drawish_openings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five opening codes by draw rate, among those with more than ten games.

    The threshold prevents rare codes from ranking highly by chance. Rates are rounded to two decimals before ranking.
    """
    if output_dir:
        return _query_stored_star(spark, output_dir, "drawish_openings")
    return questions.drawish_openings(_games(spark, data_dir, "opening_code", "winner"))


def top_opening_per_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the most frequent opening code for each victory status."""
    if output_dir:
        return _query_stored_star(spark, output_dir, "top_opening_per_status")
    return questions.top_opening_per_status(
        _games(spark, data_dir, "victory_status", "opening_code")
    )


def longest_opening_families(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top three opening families by game length, among those with more than 50 games.

    A game's family comes from its code's name in the openings dimension, which may differ from the name
    on the game record.
    """
    if output_dir:
        return _query_stored_star(spark, output_dir, "longest_opening_families")
    valid = _read_valid_games(spark, data_dir)
    games = model.deduplicate_games(valid, "opening_code", "turns")
    return questions.longest_opening_families(games, normalize.build_openings(valid))


def players_never_white(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the players who have only played as Black."""
    if output_dir:
        return _query_stored_star(spark, output_dir, "players_never_white")
    # Duplicates don't affect the result, so skip deduplication to avoid a shuffle.
    return questions.players_never_white(_read_valid_games(spark, data_dir))


def top_white_winners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five players with the most wins as White."""
    if output_dir:
        return _query_stored_star(spark, output_dir, "top_white_winners")
    return questions.top_white_winners(_games(spark, data_dir, "winner", "white_id"))


def top_overall_winners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five players with the most wins across both colours."""
    if output_dir:
        return _query_stored_star(spark, output_dir, "top_overall_winners")
    return questions.top_overall_winners(
        _games(spark, data_dir, "winner", *PLAYER_ID_COLUMNS)
    )


def stronger_as_black(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten players among those who win more as Black than as White."""
    if output_dir:
        return _query_stored_star(spark, output_dir, "stronger_as_black")
    return questions.stronger_as_black(
        _games(spark, data_dir, "winner", *PLAYER_ID_COLUMNS)
    )


def rating_rank_per_player(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each White player's games by their rating.

    Rank 1 marks the games played at the player's highest rating. Ties share a rank and leave a
    gap, as with SQL ``RANK``.
    """
    if output_dir:
        return _query_stored_star(spark, output_dir, "rating_rank_per_player")
    raw = _read_raw_games(spark, data_dir)
    return questions.rating_rank_per_player(model.valid_rows(raw), profile=raw)


def previous_white_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return White's current and previous rating per game, for players with at least five games as White.

    The difference is the rating change between consecutive games as White. Games are ordered
    by id.
    """
    if output_dir:
        return _query_stored_star(spark, output_dir, "previous_white_rating")
    raw = _read_raw_games(spark, data_dir)
    return questions.previous_white_rating(model.valid_rows(raw), profile=raw)
