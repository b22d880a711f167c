"""SQL text helpers for the statements that restate the jobs' results (DuckDB dialect)."""

from __future__ import annotations


def exact_ratio_sql(num: str, den: str, scale: int, result_type: str) -> str:
    """``round(num / den, scale)`` half away from zero on integer operands, exactly."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    unit = f"CAST({10 ** -scale:.{scale}f} AS DECIMAL({scale + 1},{scale}))" if scale else "1"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(30,0)) * {unit} AS {result_type}) END)"


def cents_sql(col: str, scale: int = 2) -> str:
    """Unscaled integer of a decimal column."""
    return f"CAST({col} * {10 ** scale} AS HUGEINT)"


# Day of a 'dd.MM.yyyy' or 'dd/MM/yyyy' text column named ``date``; NULL otherwise.
DAY_TEXT_SQL = ("CASE WHEN regexp_full_match(date, '\\d\\d[.]\\d\\d[.]\\d\\d\\d\\d') "
                "THEN try_strptime(date, '%d.%m.%Y')::DATE "
                "WHEN regexp_full_match(date, '\\d\\d/\\d\\d/\\d\\d\\d\\d') "
                "THEN try_strptime(date, '%d/%m/%Y')::DATE END")
