"""Generators for small input tables that mimic worst-case dirty and skewed exports.

All names and text are synthetic, and many values are deliberately corrupted.
"""

import math
from datetime import timedelta
from pathlib import Path
from random import Random

from rookery.sources.inputs import GAMES_RAW
from tests.support.tables import FEED_START, append_rows, make_delivery, game

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "Ann",
    "ann",
    "ann ",
    "",
    "NA",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "Ａ",
    "\U0001f600",
]
PLAYERS = [*EDGE_CASE_NAMES, "ladder_bot", *(f"player{number}" for number in range(20))]
OPENING_NAMES = [
    "Amber Game",
    "Amber Game: Main Line",
    "Amber Game : Side Line: Deep",
    "Amber Game\t: Tabbed",
    "\xa0Birch Defense\xa0: Padded",
    'Birch Defense: "Crooked" Trap, Declined',
    "birch defense",
    ": Nameless",
    "",
]
INVALID_TIME_CONTROLS = ["15", "a+b", "1+2+3", "5+3\n", "٥+٣", "1111111111+0"]
EDGE_CASE_TEXTS = [
    "NA",
    "",
    " padded ",
    "a\r\nb",
    "a\rb",
    "ends\n",
    '"',
    '""',
    "\\",
    'x\\",y',
    "#1",
    "007",
    "é" * 5000,
]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all eight input tables, each split randomly across three files."""
    random = Random(7)
    generators = {
        "games_raw": _generate_games_raw,
        "games_csv": _generate_games_csv,
        "game_feed": _generate_game_feed,
        "player_registry": _generate_registry,
        "temp_annual": _generate_temp_annual,
        "temp_monthly": _generate_temp_monthly,
        "titles": _generate_titles,
        "health_indicators": _generate_health_indicators,
    }
    for table_name, generate_rows in generators.items():
        rows = generate_rows(random)
        random.shuffle(rows)
        for part in range(3):
            append_rows(data_dir, table_name, rows[part::3])


def _maybe_edge_case(
    random: Random, default: object, edge_cases: list, probability: float = 0.06
) -> object:
    return random.choice(edge_cases) if random.random() < probability else default


def _inject_nulls(
    random: Random,
    row: dict,
    required_columns: tuple[str, ...],
    null_rate: float = 0.015,
) -> dict:
    return {
        name: (
            value
            if name in required_columns
            else _maybe_edge_case(random, value, [None], null_rate)
        )
        for name, value in row.items()
    }


def _generate_game_fields(random: Random) -> dict:
    white_rating = random.randrange(1000, 2200, 50)
    black_rating = random.randrange(1000, 2200, 50)
    winner = "White" if random.gauss(white_rating, 400) > black_rating else "Black"
    return {
        "rated": random.random() < 0.7,
        "turns": int(random.gammavariate(2, 25)) + 1,
        "victory_status": _maybe_edge_case(
            random,
            random.choice(["Resign", "Mate", "Out of Time", "Draw"]),
            ["resign", ""],
        ),
        "winner": _maybe_edge_case(random, winner, ["Draw"], 0.1),
        "time_increment": random.choice(
            ["10+0", "5+3", "05+3", " 5 + 3 ", "999999999+0"]
        ),
        "white_id": _maybe_edge_case(
            random, random.choice(PLAYERS), ["house_bot"], 0.35
        ),
        "white_rating": _maybe_edge_case(
            random, white_rating, [0, 1400, 1800, 3000, 3001]
        ),
        "black_id": random.choice([*PLAYERS, "house_bot", "only_black"]),
        "black_rating": black_rating,
        "opening_code": _maybe_edge_case(
            random, random.choice(["A00", "a00", "B01", "C02", ""]), ["B73"], 0.35
        ),
    }


def _generate_dirty_game(random: Random, game_id: int) -> dict:
    row = game(game_id, **_generate_game_fields(random))
    row |= {
        "turns": _maybe_edge_case(
            random, row["turns"], [0, -1, 4, 5, 19, 20, 40, 41, 600]
        ),
        "winner": _maybe_edge_case(
            random,
            row["winner"],
            ["white", "WIN", "White ", "victory_status", "a.b`c", ""],
        ),
        "time_increment": _maybe_edge_case(
            random, row["time_increment"], INVALID_TIME_CONTROLS
        ),
        "moves": _maybe_edge_case(
            random,
            f"e4 m{game_id}",
            ["e4 e5", "e4 e5 ", "E4 e5", *EDGE_CASE_TEXTS],
            0.3,
        ),
        "opening_fullname": random.choice(OPENING_NAMES),
        "opening_shortname": random.choice(["Amber Game", "Birch Defense", "NA", ""]),
        "opening_response": _maybe_edge_case(random, None, ["Accepted", ""]),
    }
    return _inject_nulls(random, row, ("game_id",))


def _generate_games_raw(random: Random) -> list[dict]:
    games = [_generate_dirty_game(random, game_id) for game_id in range(-20, 600)]
    chain_games = [
        game(1000 + i, white_id=f"club{i}", black_id=f"club{i + 1}") for i in range(12)
    ]
    self_play_game = game(2**62, white_id="loner", black_id="loner")
    return [
        *games,
        *chain_games,
        self_play_game,
        *random.sample(games, 30),
        *[game(700)] * 300,
    ]


def _generate_csv_line(random: Random, game_id: int) -> str:
    def format_field(value: object) -> str:
        text = (
            random.choice(["", "NA", "n/a", "None", "NULL"])
            if value is None
            else str(value)
        )
        text = text.replace("\r", "").replace("\n", "")
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if '"' in text or "," in text or random.random() < 0.1 else text

    row = _generate_dirty_game(random, game_id)
    row["rated"] = _maybe_edge_case(
        random, row["rated"], ["TRUE", "fAlSe", "yes", "1", " true"]
    )
    row["opening_moves"] = _maybe_edge_case(
        random,
        3,
        ["+7", "-0", "7.0", " 7", "1e3", ".5", "x", 2**63, -(2**63), "٣"],
        0.12,
    )
    line = ",".join(map(format_field, row.values()))
    unclosed_quote_line = line.rpartition(",")[0] + ',"cut ""here""'
    return _maybe_edge_case(
        random,
        line,
        ["", " ", line + ",", line.partition(",")[2], unclosed_quote_line, "," * 16],
        0.1,
    )


def _generate_games_csv(random: Random) -> list[dict]:
    header = ",".join(GAMES_RAW.names)
    files = {
        f"export_{file_index}.csv": [
            header,
            *(
                _generate_csv_line(random, random.randrange(400))
                for _ in range(num_rows)
            ),
        ]
        for file_index, num_rows in enumerate([200, 80, 0])
    }
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line": line}
        for line_id, (name, line_no, line) in enumerate(lines)
    ]


def _generate_game_feed(random: Random) -> list[dict]:
    invalid_overrides = [
        {"white_id": "stranger"},
        {"opening_code": "Z99"},
        {"turns": 0},
        {"rated": 2},
        {"winner": "white"},
    ]
    rows = []
    for delivery_id in range(400):
        received_at = FEED_START + timedelta(minutes=30 * (delivery_id // 3))
        delay = timedelta(
            seconds=random.choice([-5, 0, 60, 3600, 3600.000001, 86_400 * 200])
        )
        game_id = _maybe_edge_case(
            random,
            2000 + random.randrange(250),
            [random.randrange(600), 2000, 2000],
            0.15,
        )
        game_fields = _generate_game_fields(random) | _maybe_edge_case(
            random, {}, invalid_overrides
        )
        row = make_delivery(
            delivery_id,
            game_id,
            batch_id=delivery_id // 3,
            received_at=received_at,
            **game_fields,
        )
        row["ended_at"] = _maybe_edge_case(random, received_at - delay, [None])
        rows.append(
            _inject_nulls(
                random, row, ("delivery_id", "batch_id", "received_at"), 0.004
            )
        )
    redeliveries = [
        {**row, "delivery_id": 400 + n, "batch_id": 200 + n}
        for n, row in enumerate(random.sample(rows, 40))
    ]
    return [*rows, *redeliveries]


def _generate_registry(random: Random) -> list[dict]:
    countries = [
        "US",
        "USA",
        "us",
        " US",
        "United States",
        "Deutschland",
        "RUS",
        "IN",
        "Spain",
        "",
        None,
    ]
    accounts = [
        {
            "username": random.choice(
                [
                    *PLAYERS[:22],
                    "house_bot",
                    "HOUSE_BOT",
                    *(f"idle{n}" for n in range(15)),
                ]
            ),
            "display_name": random.choice(EDGE_CASE_TEXTS),
            "country": random.choice(countries),
            "registered_year": 2020,
            "rating_registry": random.randrange(800, 2400),
            "total_games_registry": random.randrange(60),
            "account_status": "active",
            "email_verified": True,
            "join_platform": "web",
        }
        for _ in range(70)
    ]
    accounts = [
        _inject_nulls(random, account, ("username",), 0.2) for account in accounts
    ]
    return [*accounts, *accounts[:1] * 30]


def _generate_anomaly(random: Random) -> float | None:
    return _maybe_edge_case(
        random,
        round(random.gauss(0.1, 0.3), 1),
        [None, math.nan, math.inf, -math.inf, 0.0],
        0.15,
    )


def _generate_temp_annual(random: Random) -> list[dict]:
    rows = [
        {
            "station_id": station,
            "source": source,
            "year": year,
            "mean": None if station == 4 else _generate_anomaly(random),
        }
        for station, num_years in enumerate([140, 30, 12, 1, 3])
        for source in ("GISTEMP", "gistemp")
        for year in random.sample(range(1880, 2025), num_years)
    ]
    return [*rows, *random.sample(rows, 20), *rows[:1] * 150]


def _generate_temp_monthly(random: Random) -> list[dict]:
    edge_case_months = [
        "1986-13",
        "1986-00",
        "1986M01",
        "1986-1",
        "1986-01\n",
        " 1986-01",
        "19860-01",
        "9999-12",
        "0000-01",
        "",
    ]
    months = {
        f"{random.randrange(1940, 1985)}-{random.randrange(1, 13):02d}"
        for _ in range(50)
    }
    rows = [
        {
            "station_id": station,
            "source": source,
            "year": month,
            "mean": _generate_anomaly(random),
        }
        for station in (1, 2)
        for source in ("GISTEMP", "landsea")
        for month in [*sorted(months), *edge_case_months]
    ]
    return [*rows, *random.sample(rows, 20)]


def _generate_titles(random: Random) -> list[dict]:
    dates = [
        "February 29, 2016",
        "February 29, 2015",
        "April 31, 2016",
        "May 0, 2016",
        "MAY 07, 2021",
        "Apr 9, 2016",
    ]
    dates += [
        "\xa0june 1, 2013\t",
        "April  9, 2016",
        "April 9,2016",
        "2016-04-09",
        "Smarch 1, 2016",
    ]
    dates += ["May 1, 0000", ""]
    country_lists = [
        "Ebria",
        "Ebria, Zorland",
        "Ebria,Zorland",
        "Ebria, Ebria",
        ", Ebria",
        "Zorland, ",
        "ebria,  Ebria",
        "",
    ]
    rows = [
        {
            "title_id": title_id,
            "type": _maybe_edge_case(
                random, random.choice(["Movie", "TV Show"]), ["movie", "Short", ""]
            ),
            "title": random.choice(EDGE_CASE_TEXTS),
            "country": random.choice([*country_lists, *EDGE_CASE_NAMES]),
            "date_added": _maybe_edge_case(
                random,
                f"May {random.randrange(1, 31)}, {random.randrange(2011, 2024)}",
                dates,
                0.4,
            ),
            "release_year": 2001,
            "duration": _maybe_edge_case(
                random,
                f"{random.randrange(1, 222)} min",
                ["unknown", "1 h 40 min", "٣ min", "-5.5"],
            ),
            "listed_in": "Drama, Comedy",
            "description": random.choice(EDGE_CASE_TEXTS)
            + random.choice(EDGE_CASE_TEXTS),
        }
        for title_id in range(300)
    ]
    return [_inject_nulls(random, row, ("title_id",), 0.03) for row in rows]


def _generate_health_indicators(random: Random) -> list[dict]:
    rows = []
    for district in range(60):
        for year in (2000, 2001, 2002):
            schooling = round(random.uniform(4, 18), 1)
            mortality = float(random.randrange(50, 400))
            double_fields = {
                "life_expectancy": round(
                    random.gauss(60 + schooling - mortality / 40, 2), 1
                ),
                "adult_mortality": mortality,
                "alcohol": random.choice([0.0, -0.0, 0.1, 7.5]),
                "bmi": 0.1,
                "immunization": 1e9 + random.randrange(1000),
                "hiv_aids": _maybe_edge_case(random, 0.1, [random.random()], 0.5),
                "gdp": random.lognormvariate(8, 2),
                "income_composition": random.random(),
                "schooling": schooling,
                "clinic_density": None,
            }
            row = {
                "area": f"D{district}",
                "country": "Ebria",
                "year": year,
                "status": _maybe_edge_case(
                    random,
                    "Developed" if schooling > 12 else "Developing",
                    ["developed"],
                ),
                "infant_deaths": random.randrange(5),
                "population": random.randrange(10**12),
                "survey_round": 1,
                **{
                    name: _maybe_edge_case(
                        random, value, [math.nan, math.inf, -math.inf]
                    )
                    for name, value in double_fields.items()
                },
            }
            rows.append(_inject_nulls(random, row, ("area", "country", "year")))
    return [*rows, *rows[:1] * 60]
