"""Run user-supplied SQL queries."""

import re

from pyspark.sql import DataFrame, SparkSession

ACTIVE_PLAYER_REPERTOIRES_SQL = """
WITH white_codes AS (
    SELECT white_id, opening_code, count(*) AS played FROM games GROUP BY white_id, opening_code
),
repertoires AS (
    SELECT white_id AS username, sum(played) AS white_games, count(DISTINCT opening_shortname) AS opening_names
    FROM white_codes JOIN openings USING (opening_code)
    GROUP BY white_id
)
SELECT username, total_games, white_games, opening_names
FROM players JOIN repertoires USING (username)
WHERE total_games > (SELECT avg(total_games) FROM players)
"""

_COMMENT_PATTERN = r"--[^\n]*(?:\n|\Z)|/\*(?:[^*]|\*(?!/))*\*/"
_QUOTED_PATTERN = r"""(?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`)"""

# Matches trailing semicolons, even if comments follow. Quoted text and comments are captured to preserve them.
_TRAILING_SEMICOLON_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN}|{_COMMENT_PATTERN})|;(?=(?:[\s;]|{_COMMENT_PATTERN})*\Z)",
    re.DOTALL,
)


def run_query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run a Spark SQL query, exposing each keyword argument as a table.

    The table names are scoped to this query, so the session's views are unaffected. Statements other
    than queries are rejected.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = (
        _TRAILING_SEMICOLON_PATTERN.sub(r"\1", sql)
        .replace("{", "{{")
        .replace("}", "}}")
    )
    return spark.sql(f"WITH {ctes} (\n{query}\n)", **tables)
