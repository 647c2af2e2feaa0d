"""Stored answers of the price-extraction model: validation and bookkeeping.

A response is the raw answer for one (spider, batch_key) batch.  It is
accepted only when it is a JSON object whose ``items`` are all well formed;
one bad item rejects the whole response, which then goes to quarantine with
a reason.  JSON is parsed once into Spark's VARIANT type so type checks
(string versus number versus list) stay on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.text import (
    DECIMAL_TEXT, PRICE, collapse_prices, parse_answer_date, strip_ws, to_price,
)

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_string(v: Column) -> Column:
    return F.coalesce(_vtype(v) == "STRING", F.lit(False))


def _price_ok(e: Column) -> Column:
    t = _vtype(e)
    text = strip_ws(F.try_variant_get(e, "$", "string"))
    return F.coalesce(t.rlike(NUMERIC_VARIANT) | ((t == "STRING") & text.rlike(DECIMAL_TEXT)), F.lit(False))


def _item_ok(item: Column) -> Column:
    prices = F.try_variant_get(item, "$.most_recent_price", "array<variant>")
    return (
        F.coalesce(_vtype(item).startswith("OBJECT"), F.lit(False))
        & _is_string(_field(item, "sic"))
        & _is_string(_field(item, "price_date"))
        & F.coalesce(F.forall(prices, _price_ok), F.lit(False))
    )


def checked_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``accepted``, a rejection ``reason`` and, when
    accepted, its ``items`` as ``array<variant>``."""
    v = F.try_parse_json(F.col("body"))
    r = responses.select(
        "response_id", "spider", "batch_key", "requested_at", "error",
        F.col("body").isNull().alias("_no_body"), v.alias("_v"),
    ).withColumn("_items", F.try_variant_get(F.col("_v"), "$.items", "array<variant>"))
    reason = (
        F.when(F.col("error").isNotNull(), F.lit("model error"))
        .when(F.col("_no_body"), F.lit("no body"))
        .when(F.col("_v").isNull(), F.lit("malformed json"))
        .when(~F.coalesce(_vtype(F.col("_v")).startswith("OBJECT"), F.lit(False)), F.lit("not an object"))
        .when(F.col("_items").isNull(), F.lit("items not a list"))
        .when(~F.forall("_items", _item_ok), F.lit("bad item"))
    )
    return r.withColumn("reason", reason).select(
        "response_id", "spider", "batch_key", "requested_at",
        F.col("reason").isNull().alias("accepted"), "reason",
        F.when(F.col("reason").isNull(), F.col("_items")).alias("items"),
    )


def rejected_responses(checked: DataFrame) -> DataFrame:
    """Quarantine rows: rejected responses with their reason.

    The reason passes through an outer explode so the "is rejected" test
    runs after it; a plain filter would be pushed below the JSON parse and
    re-evaluate the whole check inside the filter."""
    return checked.select(
        "response_id", "spider", "batch_key", "requested_at", F.explode_outer(F.array("reason")).alias("reason"),
    ).where(F.col("reason").isNotNull())


ITEM_COLUMNS = (
    "response_id", "spider", "batch_key", "requested_at", "item_pos", "sic", "prices", "price",
    "price_date", "price_date_raw",
)


def explode_items(checked: DataFrame) -> DataFrame:
    """One typed row per item of the accepted responses.

    ``prices`` are decimals rounded half up; ``price`` collapses one price to
    itself and two to their mean (other counts give null); ``price_date`` is
    parsed leniently and ``price_date_raw`` keeps the text.
    """
    # Rejected responses carry null items; exploding with the outer form and
    # dropping empty rows after the explode keeps the JSON check from being
    # pushed (and re-evaluated) into a filter below it.
    ok = checked.select(
        "response_id", "spider", "batch_key", "requested_at",
        F.posexplode_outer("items").alias("item_pos", "_item"),
    ).where(F.col("_item").isNotNull())
    item = F.col("_item")
    prices = F.transform(
        F.try_variant_get(item, "$.most_recent_price", "array<variant>"),
        lambda e: to_price(strip_ws(F.try_variant_get(e, "$", "string"))),
    ).cast(f"array<{PRICE}>")
    raw_date = F.try_variant_get(item, "$.price_date", "string")
    return ok.select(
        "response_id", "spider", "batch_key", "requested_at",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.try_variant_get(item, "$.sic", "string").alias("sic"),
        prices.alias("prices"),
        raw_date.alias("price_date_raw"),
    ).select(
        *ITEM_COLUMNS[:7],
        collapse_prices("prices").alias("price"),
        parse_answer_date("price_date_raw").alias("price_date"),
        "price_date_raw",
    )


def validate_model_items(responses: DataFrame) -> DataFrame:
    return explode_items(checked_responses(responses))


def batch_answer_state(checked: DataFrame) -> DataFrame:
    """Per answered batch: whether any response was accepted, how many were
    not, and the current answer (latest accepted by ``requested_at`` then
    ``response_id``)."""
    acc = F.col("accepted")
    return checked.groupBy("spider", "batch_key").agg(
        F.max(acc.cast("int")).cast("boolean").alias("answered"),
        F.count_if(~acc).alias("n_failed"),
        F.max(F.when(acc, F.struct("requested_at", "response_id"))).alias("_current"),
    ).withColumn("current_response_id", F.col("_current.response_id")).drop("_current")


def current_answers(checked: DataFrame) -> DataFrame:
    """Each answered batch's current answer (its latest accepted response by
    ``requested_at``, then id) with its validated items, in the shape of
    ``checked``.  A ``max_by`` per batch is a partial aggregation, so a hot
    batch is reduced on every partition first."""
    acc = F.col("accepted")
    current = checked.groupBy("spider", "batch_key").agg(F.max_by(
        F.when(acc, F.struct("response_id", "requested_at", "items")),
        F.when(acc, F.struct("requested_at", "response_id"))).alias("_c")).where(F.col("_c").isNotNull())
    return current.select(
        "_c.response_id", "spider", "batch_key", "_c.requested_at", F.lit(True).alias("accepted"), "_c.items")


def current_items(checked: DataFrame) -> DataFrame:
    """Items of each batch's current answer, in one pass over the answers."""
    return explode_items(current_answers(checked))


def resume_pending_batches(batches: DataFrame, checked: DataFrame) -> DataFrame:
    """Batches still needing a model request: no accepted response yet.
    A batch answered once is done, whatever later responses say."""
    state = batch_answer_state(checked).select("spider", "batch_key", "answered", "n_failed")
    j = batches.select("spider", "batch_key", "n_specs").join(state, ["spider", "batch_key"], "left")
    return j.where(~F.coalesce("answered", F.lit(False))).select(
        "spider", "batch_key", "n_specs", F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed")
    )


def retry_failed_batches(checked: DataFrame) -> DataFrame:
    """Replays each batch's requests in ``requested_at`` (then id) order and
    stops at the first accepted one; ``attempts`` counts the requests made.

    Two aggregations joined on the batch key: both are partial
    (map-side) aggregations, so a hot batch never sits in one task.
    """
    key = F.struct("requested_at", "response_id")
    first_ok = checked.groupBy("spider", "batch_key").agg(
        F.min(F.when(F.col("accepted"), key)).alias("_first")
    )
    j = checked.select("spider", "batch_key", "requested_at", "response_id").join(
        first_ok, ["spider", "batch_key"]
    )
    counted = F.col("_first").isNull() | (F.struct("requested_at", "response_id") <= F.col("_first"))
    return j.groupBy("spider", "batch_key").agg(
        F.count_if(counted).alias("attempts"),
        F.max(F.col("_first.response_id")).alias("response_id"),
    ).withColumn("succeeded", F.col("response_id").isNotNull())


def answer_coverage(members: DataFrame, batches: DataFrame, checked: DataFrame) -> DataFrame:
    """Per batch: how many requested series its current answer covers and
    how many answered series were never requested."""
    current = current_answers(checked)
    state = current.select("spider", "batch_key", "response_id")
    answered = explode_items(current).where(F.col("sic").isNotNull()).select(
        "spider", "batch_key", "sic"
    ).distinct().withColumn("_ans", F.lit(True))
    asked = members.select("spider", "batch_key", "sic").distinct().withColumn("_req", F.lit(True))
    both = asked.join(answered, ["spider", "batch_key", "sic"], "full")
    counts = both.groupBy("spider", "batch_key").agg(
        F.count_if(F.col("_req") & F.col("_ans")).alias("n_answered"),
        F.count_if(F.col("_ans") & F.col("_req").isNull()).alias("n_unrequested"),
        F.count_if(F.col("_req")).alias("n_specs"),
    )
    b = batches.select("spider", "batch_key").join(state, ["spider", "batch_key"], "left")
    return b.join(counts, ["spider", "batch_key"], "left").select(
        "spider", "batch_key", "response_id",
        F.coalesce("n_specs", F.lit(0)).alias("n_specs"),
        F.when(F.col("response_id").isNotNull(), F.coalesce("n_answered", F.lit(0))).otherwise(0).alias("n_answered"),
        F.when(F.col("response_id").isNotNull(), F.coalesce("n_unrequested", F.lit(0))).otherwise(0).alias("n_unrequested"),
    )


# ---- reference SQL (DuckDB), used by the tests to check the jobs above ------------------

_NUM_JSON = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
_DEC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_ymd(y: str, m: str, d: str) -> str:
    return f"try_cast(printf('%04d-%02d-%02d', try_cast({y} AS INTEGER), try_cast({m} AS INTEGER), try_cast({d} AS INTEGER)) AS DATE)"


_MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"


def sql_answer_date(s: str) -> str:
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T].*)?$"
    slash = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    short = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    dash = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$"
    long_ = r"^([A-Za-z]+)\s+([0-9]{1,2}),\s*([0-9]{4})$"

    def g(p, i):
        return f"regexp_extract({s}, '{p}', {i})"

    abbrev = f"list_position(list_transform({_MONTHS}, lambda x: x[1:3]), lower({g(dash, 2)}))"
    full = f"list_position({_MONTHS}, lower({g(long_, 1)}))"
    return (
        "coalesce("
        f"CASE WHEN regexp_matches({s}, '{iso}') THEN {_sql_ymd(g(iso, 1), g(iso, 2), g(iso, 3))} END, "
        f"CASE WHEN regexp_matches({s}, '{slash}') THEN {_sql_ymd(g(slash, 3), g(slash, 1), g(slash, 2))} END, "
        f"CASE WHEN regexp_matches({s}, '{short}') THEN {_sql_ymd('2000 + ' + 'try_cast(' + g(short, 3) + ' AS INTEGER)', g(short, 1), g(short, 2))} END, "
        f"CASE WHEN regexp_matches({s}, '{dash}') THEN {_sql_ymd('2000 + ' + 'try_cast(' + g(dash, 3) + ' AS INTEGER)', abbrev, g(dash, 1))} END, "
        f"CASE WHEN regexp_matches({s}, '{long_}') THEN {_sql_ymd(g(long_, 3), full, g(long_, 2))} END, "
        f"CASE WHEN regexp_matches({s}, '{slash}') THEN {_sql_ymd(g(slash, 3), g(slash, 2), g(slash, 1))} END)"
    )


CHECKED_RESPONSES_SQL = f"""
SELECT response_id, spider, batch_key, requested_at,
       CASE WHEN error IS NULL AND body IS NOT NULL AND json_valid(body)
                 AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
            THEN coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$.items') AS JSON[]), lambda it:
               CASE WHEN json_type(it) = 'OBJECT'
                         AND coalesce(json_type(it, '$.sic') = 'VARCHAR', false)
                         AND coalesce(json_type(it, '$.price_date') = 'VARCHAR', false)
                         AND coalesce(json_type(it, '$.most_recent_price') = 'ARRAY', false)
                    THEN coalesce(list_bool_and(list_transform(
                           CAST(json_extract(it, '$.most_recent_price') AS JSON[]), lambda e:
                           CASE WHEN json_type(e) IN {_NUM_JSON} THEN true
                                WHEN json_type(e) = 'VARCHAR'
                                THEN regexp_matches({_sql_strip("(e->>'$')")}, '{_DEC_TEXT}')
                                ELSE false END)), true)
                    ELSE false END)), true)
            ELSE false END AS accepted,
       body
FROM model_responses
"""

_ITEMS_SQL = f"""
SELECT response_id, spider, batch_key, requested_at, CAST(pos - 1 AS INTEGER) AS item_pos,
       it->>'$.sic' AS sic,
       list_transform(CAST(json_extract(it, '$.most_recent_price') AS JSON[]),
                      lambda e: round(CAST({_sql_strip("(e->>'$')")} AS DECIMAL(38,24)), 6)::DECIMAL(18,6)) AS prices,
       it->>'$.price_date' AS price_date_raw
FROM (
  SELECT response_id, spider, batch_key, requested_at,
         unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS it,
         unnest(generate_series(1, CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos
  FROM checked WHERE accepted
)
"""

VALIDATE_MODEL_ITEMS_BODY_SQL = f"""
checked AS ({CHECKED_RESPONSES_SQL}),
raw_items AS ({_ITEMS_SQL}),
items AS (
  SELECT response_id, spider, batch_key, requested_at, item_pos, sic, prices,
         CASE len(prices) WHEN 1 THEN prices[1]
              WHEN 2 THEN round((prices[1] + prices[2]) * 0.5, 6)::DECIMAL(18,6) END AS price,
         {sql_answer_date(_sql_strip('price_date_raw'))} AS price_date,
         price_date_raw
  FROM raw_items
)
"""

VALIDATE_MODEL_ITEMS_SQL = f"""
WITH {VALIDATE_MODEL_ITEMS_BODY_SQL}
SELECT * FROM items
"""

BATCH_STATE_SQL = """
SELECT spider, batch_key, bool_or(accepted) AS answered, count(*) FILTER (WHERE NOT accepted) AS n_failed,
       arg_max(response_id, (requested_at, response_id)) FILTER (WHERE accepted) AS current_response_id
FROM checked GROUP BY spider, batch_key
"""


def _batches_sql() -> str:
    from pricewatch.operators.routing import BATCHES_BODY_SQL
    return BATCHES_BODY_SQL


RESUME_PENDING_BATCHES_SQL = f"""
WITH {_batches_sql()},
checked AS ({CHECKED_RESPONSES_SQL}),
state AS ({BATCH_STATE_SQL})
SELECT b.spider, b.batch_key, b.n_specs, coalesce(s.n_failed, 0) AS n_failed
FROM batches b LEFT JOIN state s ON b.spider = s.spider AND b.batch_key = s.batch_key
WHERE NOT coalesce(s.answered, false)
"""

RETRY_FAILED_BATCHES_SQL = f"""
WITH checked AS ({CHECKED_RESPONSES_SQL}),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY spider, batch_key ORDER BY requested_at, response_id) AS n
  FROM checked
),
first_ok AS (
  SELECT spider, batch_key, min(n) FILTER (WHERE accepted) AS n_ok, count(*) AS n_all FROM ordered
  GROUP BY spider, batch_key
)
SELECT f.spider, f.batch_key, coalesce(f.n_ok, f.n_all) AS attempts,
       (SELECT o.response_id FROM ordered o WHERE o.spider = f.spider AND o.batch_key = f.batch_key AND o.n = f.n_ok)
         AS response_id,
       f.n_ok IS NOT NULL AS succeeded
FROM first_ok f
"""

ANSWER_COVERAGE_SQL = f"""
WITH {_batches_sql()},
{VALIDATE_MODEL_ITEMS_BODY_SQL},
state AS ({BATCH_STATE_SQL}),
asked AS (SELECT DISTINCT spider, batch_key, sic FROM work_list WHERE routed AND batch_key IS NOT NULL),
answered AS (
  SELECT DISTINCT i.spider, i.batch_key, i.sic FROM items i
  JOIN state s ON i.response_id = s.current_response_id WHERE i.sic IS NOT NULL
)
SELECT b.spider, b.batch_key, s.current_response_id AS response_id,
       (SELECT count(*) FROM asked a WHERE a.spider = b.spider AND a.batch_key = b.batch_key) AS n_specs,
       (SELECT count(*) FROM asked a JOIN answered x ON a.spider = x.spider AND a.batch_key = x.batch_key AND a.sic = x.sic
        WHERE a.spider = b.spider AND a.batch_key = b.batch_key) AS n_answered,
       (SELECT count(*) FROM answered x WHERE x.spider = b.spider AND x.batch_key = b.batch_key
          AND NOT EXISTS (SELECT 1 FROM asked a WHERE a.spider = x.spider AND a.batch_key = x.batch_key AND a.sic = x.sic))
         AS n_unrequested
FROM batches b LEFT JOIN state s ON b.spider = s.spider AND b.batch_key = s.batch_key
"""

QUARANTINED_RESPONSES_SQL = f"""
WITH checked AS ({CHECKED_RESPONSES_SQL})
SELECT c.response_id, c.spider, c.batch_key, c.requested_at,
       CASE WHEN r.error IS NOT NULL THEN 'model error'
            WHEN r.body IS NULL THEN 'no body'
            WHEN NOT json_valid(r.body) THEN 'malformed json'
            WHEN json_type(r.body) <> 'OBJECT' THEN 'not an object'
            WHEN coalesce(json_type(r.body, '$.items'), '') <> 'ARRAY' THEN 'items not a list'
            ELSE 'bad item' END AS reason
FROM checked c JOIN model_responses r ON c.response_id = r.response_id
WHERE NOT c.accepted
"""
