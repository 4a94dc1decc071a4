"""DuckDB SQL expression builders shared by the `sql` modules."""


def trimmed(expr: str) -> str:
    return f"nullif(trim({expr}, ' '), '')"


def title_case(expr: str, word_chars: str = r"\pL") -> str:
    tokens = f"regexp_extract_all({expr}, '[{word_chars}]+|[^{word_chars}]+')"
    capitalized = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"CASE WHEN {expr} = '' THEN '' ELSE array_to_string({capitalized}, '') END"


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def double(expr: str) -> str:
    return finite(f"TRY_CAST({expr} AS DOUBLE)")


def cast_if(expr: str, pattern: str, data_type: str) -> str:
    matches = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {matches} THEN TRY_CAST({expr} AS {data_type}) END"


def integer(expr: str, data_type: str = "INTEGER") -> str:
    return cast_if(expr, r" *-?\d+ *", data_type)


def money(expr: str) -> str:
    return cast_if(expr, r" *-?\d{1,9}(\.\d{1,4})? *", "DECIMAL(13,4)")


def iso_date(expr: str) -> str:
    return cast_if(expr, r"\d{4}-\d\d-\d\d", "DATE")


def mixed_date(expr: str) -> str:
    year_first_pattern = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{year_first_pattern}') THEN TRY_CAST({expr} AS DATE)
        WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}}')
            THEN try_strptime({expr}, ['%m/%d/%Y', '%d/%m/%Y'])::DATE END"""


def minute_timestamp(expr: str, separator: str = "T") -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d{separator}([01]\d|2[0-3]):\d\d"
    parsed = f"try_strptime({expr}, '%Y-%m-%d{separator}%H:%M')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def valid_json(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN {expr} END"


def json_field(expr: str, path: str) -> str:
    return f"json_extract_string({expr}, '$.{path}')"


def divide_half_up(
    dividend: str, divisor: str, precision: int, scale: int, decimals: int = 0
) -> str:
    """Divide a value with up to `decimals` places by an integer; round half up in integer math."""
    numerator = f"(({dividend}) * {10**decimals})::HUGEINT"
    denominator = f"(nullif({divisor}, 0)::HUGEINT * {10**decimals})"
    unscaled = f"sign({numerator}) * ((abs({numerator}) * {2 * 10**scale} + {denominator}) // (2 * {denominator}))"
    scale_factor = f"0.{1:0{scale}}"
    return f"(TRY_CAST({unscaled} AS DECIMAL({precision},0)) * {scale_factor})::DECIMAL({precision},{scale})"


def exact_mean(expr: str, precision: int, scale: int) -> str:
    return divide_half_up(
        f"sum({expr})", f"count({expr})", precision, scale, decimals=8
    )


SPANISH_DAYS = (
    "['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']"
)
