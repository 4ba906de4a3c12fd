"""Parsing fetched API payloads: daily bars, sector performance, statements.

Each parser reads the JSON body with ``from_json`` and a schema that goes
only as deep as the data key; bars, horizons and statement records are read
from their own texts afterwards, so an odd one costs only itself. A
corrupt-record column tells malformed bodies apart from valid objects that
lack the data key, so every payload gets exactly one outcome: rows, or a
reject reason, first that applies:

``http_status`` (not 200), ``empty_body`` (NULL or blank), ``bad_json``
(unparsable, or not an object of the expected shape) and ``no_data``
(an object without its data key).

All of it is narrow per-row work: no shuffle until a job merges the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.text import clean_item_name, is_blank

CORRUPT = "_corrupt_record"

# Field keys of one daily bar in a price payload, and the column each becomes.
PRICE_FIELDS = {
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "adjusted_close": "adjusted_close",
    "volume": "volume",
    "dividend_amount": "dividend_amount",
    "split_coefficient": "split_coefficient",
}

# Horizon keys of a sector payload and the column each becomes.
SECTOR_HORIZONS = {
    "realtime": "real_time_performance",
    "realtime_2": "real_time_performance2",
    "day_1": "day_performance_1",
    "day_5": "day_performance_5",
    "day_30": "day_performance_30",
    "day_90": "day_performance_90",
    "ytd": "performance_ytd",
    "year_1": "year_performance_1",
    "year_5": "year_performance_5",
    "year_10": "year_performance_10",
}

BAR_COLUMNS = (
    "payload_id", "ticker", "bar_date", "open", "high", "low", "close", "adjusted_close", "volume",
    "dividend_amount", "split_coefficient", "batch_id", "fetched_at",
)


def _quoted(name: str) -> str:
    return f"`{name}`"


# A JSON string (kept whole), or a number outside strings.
STRING_OR_NUMBER = (
    r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
    r"|(?<![\w.+-])(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?![\w.+-])"
)


def numbers_as_text(body: Column) -> Column:
    """The JSON body with its numbers put in quotes, so that their digits stay as written.

    The mark U+0001 can't occur in valid JSON: each number gets one on either
    side, each string two after it, which go away again.
    """
    marked = F.regexp_replace(body, STRING_OR_NUMBER, "$1\u0001$2\u0001")
    quoted = F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))
    return F.when(body.rlike(r"[:,\[]\s*-?\d"), quoted).otherwise(body)


def _parse(body: Column, fields: str) -> Column:
    """Struct of ``body`` (with ``fields``), ``complete`` and the corrupt record.

    ``from_json`` ignores what follows the first value. Inside an outer object
    with a last key, text after the body's closing brace shows.
    """
    whole = F.concat(F.lit('{"body":'), numbers_as_text(body), F.lit(',"complete":true}'))
    schema = f"struct<body: struct<{fields}>, complete: boolean, {CORRUPT}: string>"
    return F.from_json(whole, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def _reason(status: Column | None, body: Column, parsed: Column, has_data: Column) -> Column:
    corrupt = parsed["body"].isNull() | parsed["complete"].isNull() | parsed[CORRUPT].isNotNull()
    chain = F.when(F.lit(False), F.lit(None))
    if status is not None:
        chain = F.when(F.coalesce(status != 200, F.lit(True)), F.lit("http_status"))
    return (
        chain.when(is_blank(body), F.lit("empty_body"))
        .when(corrupt, F.lit("bad_json"))
        .when(~F.coalesce(has_data, F.lit(False)), F.lit("no_data"))
    )


PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_number(text: Column) -> Column:
    """Text read as a double; '', NULL or anything but a plain decimal number gives NULL."""
    number = F.trim(text)
    return F.when(number.rlike(PLAIN_NUMBER), number.try_cast("double"))


def to_integer(text: Column) -> Column:
    return (F.trim(text)).try_cast("bigint")


# ---------------------------------------------------------------------------
# Daily bars
# ---------------------------------------------------------------------------

def price_payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Each price payload with its ``series`` (date key to the bar's JSON text) and a reject ``reason``."""
    parsed = payloads.select("*", _parse(F.col("body"), "series: map<string, string>").alias("p"))
    reason = _reason(F.col("http_status"), F.col("body"), F.col("p"), F.col("p.body.series").isNotNull())
    return parsed.select(
        "payload_id", "ticker", "batch_id", "fetched_at", reason.alias("reason"), F.col("p.body.series").alias("series")
    )


def price_rows(outcomes: DataFrame, fields: dict[str, str] = PRICE_FIELDS) -> DataFrame:
    """Everything read from price payloads: their typed bars, and one row without a bar for each rejected payload.

    Stored once, it serves both ``usable_bars`` and ``payload_rejects``.
    """
    schema = ", ".join(f"{_quoted(k)} string" for k in fields)
    usable = F.when(F.col("reason").isNull(), F.col("series"))
    rows = outcomes.select(
        "payload_id", "ticker", "batch_id", "fetched_at", "reason", F.explode_outer(usable).alias("day", "bar")
    ).withColumn("v", F.from_json("bar", schema))
    values = []
    for key, column in fields.items():
        text = F.col("v")[key]
        values.append((to_integer(text) if column == "volume" else to_number(text)).alias(column))
    return rows.select(
        "payload_id", "ticker", F.try_to_date(F.col("day"), "yyyy-MM-dd").alias("bar_date"),
        *values, "batch_id", "fetched_at", "reason",
    )


def usable_bars(rows: DataFrame) -> DataFrame:
    """The bars among ``price_rows``."""
    return rows.where(F.col("bar_date").isNotNull()).select(*BAR_COLUMNS)


def price_bars(outcomes: DataFrame, fields: dict[str, str] = PRICE_FIELDS) -> DataFrame:
    """One typed bar per usable payload and parsable date key; nothing deduplicated.

    A date whose value isn't an object gives a bar without figures.
    """
    return usable_bars(price_rows(outcomes.where(F.col("reason").isNull()), fields))


def payload_rejects(outcomes: DataFrame, source: str, id_column: str, ticker: Column | None = None) -> DataFrame:
    """Reject rows in the common layout (source, record_id, position, ticker, reason)."""
    return outcomes.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"),
        F.col(id_column).cast("bigint").alias("record_id"),
        F.lit(None).cast("int").alias("position"),
        (ticker if ticker is not None else F.col("ticker")).cast("string").alias("ticker"),
        "reason",
    )


# ---------------------------------------------------------------------------
# Sector performance
# ---------------------------------------------------------------------------

def sector_payload_outcomes(payloads: DataFrame, horizons: dict[str, str] = SECTOR_HORIZONS) -> DataFrame:
    """Each snapshot with its horizons (sector to text, in ``p``) and a reject ``reason``.

    A horizon that isn't an object counts as absent.
    """
    fields = ", ".join(f"{_quoted(k)}: string" for k in horizons)
    parsed = payloads.select("*", _parse(F.col("body"), fields).alias("parsed"))
    maps = [F.from_json(F.col(f"parsed.body.{_quoted(k)}"), "map<string, string>").alias(k) for k in horizons]
    parsed = parsed.withColumn("p", F.struct(*maps))
    any_horizon = F.coalesce(*[F.col(f"p.{_quoted(k)}") for k in horizons]).isNotNull()
    reason = _reason(F.col("http_status"), F.col("body"), F.col("parsed"), any_horizon)
    return parsed.select("snapshot_id", "fetched_at", reason.alias("reason"), "p")


def percent_value(text: Column) -> Column:
    """'-1.23%' gives -1.23; 'N/A', other text or NULL gives NULL."""
    return to_number(F.regexp_replace(F.trim(text), "%$", ""))


def sector_rows(outcomes: DataFrame, horizons: dict[str, str] = SECTOR_HORIZONS) -> DataFrame:
    """One row per usable snapshot and sector named under any horizon."""
    maps = [F.col(f"p.{_quoted(k)}") for k in horizons]
    sectors = F.array_distinct(F.flatten(F.array(*[F.coalesce(F.map_keys(m), F.array().cast("array<string>")) for m in maps])))
    rows = outcomes.where(F.col("reason").isNull()).select(
        "snapshot_id", F.to_date("fetched_at").alias("snapshot_date"), "fetched_at", "p",
        F.explode(sectors).alias("sector"),
    )
    return rows.select(
        "snapshot_id", "snapshot_date", "sector",
        *[percent_value(F.col(f"p.{_quoted(k)}")[F.col("sector")]).alias(col) for k, col in horizons.items()],
        "fetched_at",
    )


# ---------------------------------------------------------------------------
# Financial statements
# ---------------------------------------------------------------------------

def statement_outcomes(payloads: DataFrame) -> DataFrame:
    """Each statement payload with its ``financials`` (one JSON text per record) and a reject ``reason``."""
    parsed = payloads.select("*", _parse(F.col("body"), "financials: array<string>").alias("p"))
    reason = _reason(F.col("http_status"), F.col("body"), F.col("p"), F.col("p.body.financials").isNotNull())
    return parsed.select(
        "payload_id", "ticker", "kind", "batch_id", "fetched_at", reason.alias("reason"),
        F.col("p.body.financials").alias("financials"),
    )


def statement_rows(outcomes: DataFrame) -> DataFrame:
    """Everything read from statement payloads: their records, and one row without a position for each rejected payload.

    Stored once, it serves both ``usable_records`` and ``payload_rejects``.
    """
    usable = F.when(F.col("reason").isNull(), F.col("financials"))
    rows = outcomes.select(
        "payload_id", "ticker", "kind", "fetched_at", "reason", F.posexplode_outer(usable).alias("position", "text")
    ).withColumn("rec", F.coalesce(F.from_json("text", "map<string, string>"), F.create_map().cast("map<string, string>")))
    return rows.select(
        "payload_id", "ticker", "kind",
        F.col("position").cast("int").alias("position"),
        F.try_to_date(F.col("rec")["date"], "yyyy-MM-dd").alias("period_date"),
        F.map_filter("rec", lambda k, v: k != F.lit("date")).alias("items"),
        "fetched_at", "reason",
    )


def usable_records(rows: DataFrame) -> DataFrame:
    """The records among ``statement_rows``."""
    return rows.where(F.col("position").isNotNull()).drop("reason")


def statement_records(outcomes: DataFrame) -> DataFrame:
    """One row per reported period of a usable statement payload.

    ``items`` keeps every key but ``date`` exactly as written, values as text
    (JSON null stays NULL). An empty ``financials`` array gives no rows, and
    an element that isn't an object a record without date and items.
    """
    return usable_records(statement_rows(outcomes.where(F.col("reason").isNull())))


def with_item_collisions(records: DataFrame) -> DataFrame:
    """Flag records in which two raw item names clean to the same item."""
    keys = F.map_keys("items")
    cleaned = F.array_distinct(F.transform(keys, lambda k: clean_item_name(k)))
    return records.withColumn("collision", F.size(cleaned) < F.size(keys))


def statement_item_rows(records: DataFrame) -> DataFrame:
    """Long items of records without collisions: item, raw_item, numeric value."""
    flagged = with_item_collisions(records)
    return flagged.where(~F.col("collision")).select(
        "payload_id", "ticker", "kind", "position", "period_date", "fetched_at",
        F.explode("items").alias("raw_item", "text"),
    ).select(
        "payload_id", "ticker", "kind", "position", "period_date",
        clean_item_name("raw_item").alias("item"), "raw_item", to_number(F.col("text")).alias("value"),
        "fetched_at",
    )


def statement_collision_rejects(records: DataFrame) -> DataFrame:
    flagged = with_item_collisions(records)
    return flagged.where(F.col("collision")).select(
        F.lit("statement_payloads").alias("source"),
        F.col("payload_id").cast("bigint").alias("record_id"),
        F.col("position").cast("int").alias("position"),
        "ticker",
        F.lit("key_collision").alias("reason"),
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL, used by the tests
# ---------------------------------------------------------------------------

def _field_sql(key: str, kind: str) -> str:
    return f"TRY_CAST(trim(json_extract_string(v, '$.\"{key}\"')) AS {kind})"


USABLE_PRICE_PAYLOADS_SQL = """
SELECT * FROM price_payloads
WHERE http_status = 200 AND body IS NOT NULL AND trim(body) <> '' AND json_valid(body)
  AND json_type(body) = 'OBJECT' AND json_type(body, '$.series') = 'OBJECT'
"""

PRICE_BARS_SQL = f"""
WITH ok AS ({USABLE_PRICE_PAYLOADS_SQL}),
days AS (SELECT payload_id, ticker, batch_id, fetched_at, je.key AS day, je.value AS v
         FROM ok, json_each(ok.body, '$.series') AS je),
typed AS (
  SELECT payload_id, ticker,
         CASE WHEN regexp_full_match(day, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(day AS DATE) END AS bar_date,
         {", ".join(_field_sql(k, "BIGINT" if c == "volume" else "DOUBLE") + " AS " + c for k, c in PRICE_FIELDS.items())},
         batch_id, fetched_at
  FROM days)
SELECT * FROM typed WHERE bar_date IS NOT NULL
"""

SECTOR_ROWS_SQL = f"""
WITH ok AS (
  SELECT * FROM sector_payloads
  WHERE http_status = 200 AND body IS NOT NULL AND trim(body) <> '' AND json_valid(body)
    AND json_type(body) = 'OBJECT'),
cells AS (
  SELECT s.snapshot_id, CAST(s.fetched_at AS DATE) AS snapshot_date, h.key AS horizon, c.key AS sector,
         json_extract_string(c.value, '$') AS txt
  FROM ok s, json_each(s.body) AS h, json_each(h.value) AS c
  WHERE h.key IN ({", ".join("'" + k + "'" for k in SECTOR_HORIZONS)}) AND json_type(h.value) = 'OBJECT')
SELECT snapshot_id, snapshot_date, sector,
       {", ".join(f"max(TRY_CAST(regexp_replace(trim(txt), '%$', '') AS DOUBLE)) FILTER (WHERE horizon = '{k}') AS {c}" for k, c in SECTOR_HORIZONS.items())}
FROM cells GROUP BY snapshot_id, snapshot_date, sector
"""

STATEMENT_RECORDS_SQL = """
WITH ok AS (
  SELECT * FROM statement_payloads
  WHERE http_status = 200 AND body IS NOT NULL AND trim(body) <> '' AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.financials') = 'ARRAY'),
recs AS (SELECT payload_id, ticker, kind, fetched_at, CAST(r.key AS INTEGER) AS position, r.value AS rec
         FROM ok, json_each(ok.body, '$.financials') AS r)
SELECT payload_id, ticker, kind, position,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.date'), '\\d{4}-\\d{2}-\\d{2}')
            THEN TRY_CAST(json_extract_string(rec, '$.date') AS DATE) END AS period_date,
       rec, fetched_at
FROM recs
"""

STATEMENT_FLATTEN_SQL = f"""
WITH recs AS ({STATEMENT_RECORDS_SQL}),
kv AS (SELECT payload_id, position,
              map_from_entries(list({{'key': i.key, 'value': json_extract_string(i.value, '$')}})) AS items
       FROM recs, json_each(recs.rec) AS i WHERE i.key <> 'date' GROUP BY payload_id, position)
SELECT r.payload_id, r.ticker, r.kind, r.position, r.period_date,
       coalesce(kv.items, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS items
FROM recs r LEFT JOIN kv ON kv.payload_id = r.payload_id AND kv.position = r.position
"""

STATEMENT_ITEMS_SQL = f"""
WITH recs AS ({STATEMENT_RECORDS_SQL}),
kv AS (SELECT payload_id, ticker, kind, position, period_date, fetched_at, i.key AS raw_item,
              json_extract_string(i.value, '$') AS txt,
              regexp_replace(i.key, '[^\\p{{L}}\\p{{Nd}}_]', '', 'g') AS item
       FROM recs, json_each(recs.rec) AS i WHERE i.key <> 'date'),
bad AS (SELECT payload_id, position FROM kv GROUP BY payload_id, position HAVING count(DISTINCT item) < count(*))
SELECT payload_id, ticker, kind, position, period_date, item, raw_item, TRY_CAST(trim(txt) AS DOUBLE) AS value
FROM kv WHERE (payload_id, position) NOT IN (SELECT (payload_id, position) FROM bad)
"""
