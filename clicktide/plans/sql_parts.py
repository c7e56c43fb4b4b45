"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

HOUR_END_MS = "(floor(epoch_s / 3600)::BIGINT + 1) * 3600000"
SHOP_DAY = "(DATE '1970-01-01' + floor((epoch_s + 8 * 3600) / 86400)::INTEGER)"
HIGH_WATER_MARK = (
    "max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def build_sliding_windows_sql(events_sql: str, size_s: int, slide_s: int) -> str:
    """Build SQL that expands each timestamped event into one row per sliding window, adding ``window_end_ms``."""
    return f"""
        SELECT e.*, (floor(epoch_s / {slide_s})::BIGINT + step) * {slide_s * 1000} AS window_end_ms
        FROM ({events_sql}) e, range(1, {size_s // slide_s + 1}) steps(step) WHERE epoch_s IS NOT NULL
    """


def build_top_n_sql(
    windowed_sql: str, key: str, n: int, agg_expr: str = "count(*)", alias: str = "cnt"
) -> str:
    """Build SQL for the top ``n`` keys by ``agg_expr`` in each window from :func:`build_sliding_windows_sql`."""
    return f"""
        SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY {agg_expr} DESC, {key}) AS row_num,
               {key}, {agg_expr} AS {alias}
        FROM ({windowed_sql}) GROUP BY window_end_ms, {key} QUALIFY row_num <= {n}
    """


def build_valid_events_sql(parsed_sql: str) -> str:
    """Build SQL that selects the valid events from a parsed feed."""
    return f"SELECT * EXCLUDE (line, reason) FROM ({parsed_sql}) WHERE reason IS NULL"


def _build_parse_lines_sql(
    table: str,
    separator: str,
    min_fields: int,
    field_exprs: list[str],
    id_cols: list[str],
) -> str:
    return f"""
        SELECT seq, line, {", ".join(field_exprs)},
               CASE WHEN coalesce(line, '') = '' THEN 'empty'
                    WHEN len(f) < {min_fields} THEN 'short'
                    WHEN {" OR ".join([*(f"{name} IS NULL" for name in id_cols), "false"])} THEN 'bad_id'
                    WHEN epoch_s IS NULL THEN 'bad_time' END AS reason
        FROM (SELECT *, string_split(line, '{separator}') AS f FROM {table})
    """


def _build_parse_number_sql(position: int, pattern: str, dtype: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{position}], '{pattern}') THEN try_cast(f[{position}] AS {dtype}) END"


def _build_parse_csv_sql(table: str, **dtypes: str) -> str:
    field_exprs = [
        (
            f"f[{position}] AS {name}"
            if dtype == "TEXT"
            else f"{_build_parse_number_sql(position, '[+-]?[0-9]+', dtype)} AS {name}"
        )
        for position, (name, dtype) in enumerate(dtypes.items(), start=1)
    ]
    num_fields = len(dtypes) + 1
    time_expr = (
        _build_parse_number_sql(num_fields, "[0-9]{1,10}", "BIGINT") + " AS epoch_s"
    )
    return _build_parse_lines_sql(
        table,
        ",",
        num_fields,
        [*field_exprs, time_expr],
        [name for name, dtype in dtypes.items() if dtype != "TEXT"],
    )


_LOG_TIME = "try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')"

PARSED_BEHAVIOR = _build_parse_csv_sql(
    "behavior_lines",
    user_id="BIGINT",
    item_id="BIGINT",
    category_id="INTEGER",
    behavior="TEXT",
)
PARSED_AD_CLICKS = _build_parse_csv_sql(
    "ad_click_lines", user_id="BIGINT", ad_id="BIGINT", province="TEXT", city="TEXT"
)
PARSED_LOGINS = _build_parse_csv_sql(
    "login_lines", user_id="BIGINT", ip="TEXT", login_state="TEXT"
)
PARSED_ORDERS = _build_parse_csv_sql(
    "order_log_lines", order_id="BIGINT", event_type="TEXT", tx_id="TEXT"
)
PARSED_ACCESS = _build_parse_lines_sql(
    "access_lines",
    " ",
    7,
    [
        "f[1] AS ip",
        "f[2] AS ident",
        f"CASE WHEN strftime({_LOG_TIME}, '%d/%m/%Y:%H:%M:%S') = f[4] THEN epoch({_LOG_TIME})::BIGINT END AS epoch_s",
        "f[6] AS http_method",
        "f[7] AS url",
    ],
    [],
)
