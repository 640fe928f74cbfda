"""DuckDB SQL fragments shared by the reference queries. DuckDB lists are 1-indexed."""

# Unicode White_Space code points, for use inside a regex character class.
_WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

LINE = r"regexp_replace(line, '\r$', '')"
COMMA_FIELDS = f"string_split({LINE}, ',')"
PIPE_FIELDS = f"string_split({LINE}, '|')"
WHITE_SPACE_FIELDS = f"regexp_extract_all(line, '[^{_WHITESPACE_CHARS}]+')"


def trim_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace from `text`."""
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def integer(text: str) -> str:
    """Return SQL that parses `text` as an integer, yielding null if invalid."""
    matches_format = f"regexp_full_match({trim_whitespace(text)}, '[+-]?[0-9]{{1,18}}')"
    return f"if({matches_format}, try_cast({trim_whitespace(text)} AS BIGINT), NULL)"


def number(text: str) -> str:
    """Return SQL that parses `text` as a finite double, yielding null if invalid."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    value = f"try_cast(regexp_extract({trim_whitespace(text)}, '{pattern}') AS DOUBLE)"
    return f"if(isfinite({value}), {value}, NULL)"


def iso_date(text: str) -> str:
    """Return SQL that parses `text` as a `yyyy-MM-dd` date, yielding null if invalid."""
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"if({matches_format} AND {text} NOT LIKE '0000%', try_cast({text} AS DATE), NULL)"


def money_sum(amount: str) -> str:
    """Return SQL that sums `amount` as exact decimals and rounds to two decimal places."""
    return f"round(sum({amount}::DECIMAL(38, 8)), 2)::DOUBLE"


def md5_shard(text: str, shards: int) -> str:
    """Return SQL for the MD5 hash of `text`, as an unsigned 128-bit integer, modulo `shards`."""
    high, low = (
        f"('0x' || substr(md5({text}), {pos}, 16))::UBIGINT::UHUGEINT"
        for pos in (1, 17)
    )
    return f"((({high} << 64::UHUGEINT) + {low}) % {shards}::UHUGEINT)::INT"


def json_members(table: str) -> str:
    """Return a subquery with the `line_no`, `key`, `value` and `kind` of each JSON member.

    If a record has duplicate keys, the last occurrence is kept.
    """
    return f"""(
        SELECT line_no, m.key, m.value, CASE
            WHEN m.type IN ('BIGINT', 'UBIGINT') AND try_cast(m.value::VARCHAR AS BIGINT) NOTNULL
                THEN 'long'
            WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
            WHEN m.type = 'VARCHAR' THEN 'string'
            ELSE lower(m.type) END AS kind
        FROM {json_records(table)}, json_each(record) m
        QUALIFY row_number() OVER (PARTITION BY line_no, m.key ORDER BY m.id DESC) = 1)"""


def json_records(table: str) -> str:
    """Return a subquery with the `line_no` and `record` of each line that is a JSON object."""
    body = trim_whitespace(f"regexp_replace({trim_whitespace('line')}, ',$', '')")
    return f"""(
        SELECT line_no, if(json_valid(body), body, NULL) AS record
        FROM (SELECT line_no, {body} AS body FROM {table})
        WHERE starts_with(body, '{{') AND json_valid(body))"""
