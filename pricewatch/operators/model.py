"""Batch requests to a caller-supplied extraction model.

Each document batch becomes one request: its series (code and publisher
wording) and its document's text.  Requests are made in slices, each spread
over tasks.  A slice's answers are appended to a response store before the next
one begins, and batches with an accepted stored answer are never requested
again, so a stopped run loses one slice at most.  A failing call becomes a
response with an ``error``.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.operators.answers import checked_responses
from pricewatch.session import materialize, prepare_python

Model = Callable[[list, str], str]

# Requests whose answers are stored together.
SLICE_REQUESTS = 10_000

RESPONSE_SCHEMA = (
    "response_id bigint, spider string, batch_key string, requested_at timestamp, model string, "
    "body string, error string"
)

_NUMBER = re.compile(r"\$?([0-9][0-9,]*\.[0-9]+|[0-9]+)")
_DATE = re.compile(r"\b([0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2})\b")


def line_reader_model(specs: list, content: str) -> str:
    """A deterministic stand-in model: for each series, the first line that
    contains its wording (any case) gives the numbers after the wording as
    prices and the line's date (else the document's first date)."""
    lines = (content or "").split("\n")
    doc_date = next((m.group(1) for m in map(_DATE.search, lines) if m), "")
    items = []
    for spec in specs:
        wording = (spec.get("specification") or "").lower()
        if not wording:
            continue
        for line in lines:
            pos = line.lower().find(wording)
            if pos < 0:
                continue
            rest = line[pos + len(wording):]
            date = _DATE.search(rest)
            numbers = [n.replace(",", "") for n in _NUMBER.findall(_DATE.sub(" ", rest))]
            items.append({"sic": spec["sic"], "most_recent_price": [float(n) for n in numbers],
                          "price_date": date.group(1) if date else doc_date})
            break
    return json.dumps({"items": items})


def request_series(members: DataFrame) -> DataFrame:
    """Each batch's sorted series, ``spider, batch_key, specs``: the list that
    its one request carries."""
    pair = F.struct("sic", F.col("specification").isNull().alias("_nulls_last"), "specification")
    g = members.groupBy("spider", "batch_key").agg(F.sort_array(F.collect_list(pair)).alias("_p"))
    return g.select("spider", "batch_key", F.transform(
        "_p", lambda p: F.struct(p["sic"].alias("sic"), p["specification"].alias("specification"))).alias("specs"))


def model_requests(batches: DataFrame, documents: DataFrame) -> DataFrame:
    """One request per batch: its series and the text of its document; of
    several documents, all texts in order."""
    texts = documents.where("content is not null").groupBy("spider", "batch_key").agg(
        F.array_join(F.sort_array(F.collect_set("content")), "\n\n").alias("content"))
    return batches.join(texts, ["spider", "batch_key"]).select("spider", "batch_key", "specs", "content")


def pending_requests(requests: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Requests whose batch has no accepted stored answer."""
    if stored is None:
        return requests
    done = checked_responses(stored).where(F.col("accepted")).select("spider", "batch_key").distinct()
    return requests.join(done, ["spider", "batch_key"], "left_anti")


def model_extract(requests: DataFrame, model: Model = line_reader_model, model_name: str = "line-reader",
                  partitions: int | None = None) -> DataFrame:
    """Answers of ``model`` for every request, one response per batch."""
    spark = requests.sparkSession
    prepare_python(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    requested_at = datetime.now(timezone.utc).replace(microsecond=0)

    def run(batches):
        for b in batches:
            out = []
            for spider, key, specs, content in zip(b["spider"], b["batch_key"], b["specs"], b["content"]):
                spec_list = [{"sic": s["sic"], "specification": s["specification"]} for s in specs]
                try:
                    body, error = model(spec_list, content), None
                except Exception as exc:
                    body, error = None, f"{type(exc).__name__}: {exc}"
                out.append((spider, key, body, error))
            yield pd.DataFrame.from_records(out, columns=["spider", "batch_key", "body", "error"])

    answered = requests.repartition(n, "spider", "batch_key").mapInPandas(
        run, "spider string, batch_key string, body string, error string")
    return answered.select(
        F.xxhash64("spider", "batch_key", F.lit(requested_at.isoformat())).alias("response_id"),
        "spider", "batch_key", F.lit(requested_at).cast("timestamp").alias("requested_at"),
        F.lit(model_name).alias("model"), "body", "error",
    )


def answer_in_slices(requests: DataFrame, store: str, model: Model = line_reader_model, slice_requests: int = SLICE_REQUESTS) -> None:
    """Answer all ``requests`` and append the answers to ``store`` (Parquet),
    some ``slice_requests`` at a time."""
    waiting = materialize(requests)
    slices = -(-waiting.count() // slice_requests) or 1
    for number in range(slices):
        part = waiting.where(F.pmod(F.xxhash64("spider", "batch_key"), F.lit(slices)) == number)
        model_extract(part, model).write.mode("append").parquet(store)
