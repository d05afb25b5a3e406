"""Text snippets for the DuckDB reference queries that sit beside each job.

Each reference query restates a job's result in plain SQL over the stored
tables (registered as views under their table names), so tests can compare
the Spark job with an independent formulation.  These helpers spell the
shared parsing and rounding rules once.
"""

from __future__ import annotations


def sql_int(expr: str) -> str:
    """Integer text (commas removed) to BIGINT, NULL when not a whole integer."""
    t = f"replace({expr}, ',', '')"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def sql_int_plain(expr: str) -> str:
    """Integer text without comma removal."""
    return f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def sql_iso_date(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"
    )


def sql_us_date(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END)"
    )


def sql_compact_date(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END)"


def sql_round(expr: str, places: int) -> str:
    """Half-to-even rounding of a double on the scaled value."""
    scale = 10**places
    return f"(round_even(({expr}) * {scale}.0, 0) / {scale}.0)"


def sql_ratio(num: str, den: str, factor: int, places: int) -> str:
    """factor * num / den rounded half to even, the integer numerator scaled first."""
    scale = factor * 10**places
    core = f"round_even(CAST(({num}) AS BIGINT) * {scale} / CAST(NULLIF(({den}), 0) AS DOUBLE), 0)"
    return core if places == 0 else f"({core} / {10**places}.0)"
