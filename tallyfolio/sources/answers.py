"""Parse response logs, which have one row per request and include retries, failures and stale responses.

Each key resolves to its latest valid response, so a failed request never masks an earlier successful one. For small
responses, ``get_latest_valid_responses`` parses every row in one pass. For large responses that each contain a full
history, use ``parse_latest_valid_responses``, whose cost doesn't grow with the number of times a history was fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    max_by,
    posexplode_outer,
    row_number,
    struct,
    trim,
    when,
)

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.functions.json_text import (
    is_json,
    may_have_list,
    parse_entry,
    split_json_array,
)
from tallyfolio.operators.joins import (
    lookup_join,
    split_by_bloom_filter,
    repartition_for_fanout,
)
from tallyfolio.storage.scratch import materialize

# A response's array is distributed across tasks in chunks of this many entries.
ENTRIES_PER_CHUNK = 1000


def get_latest_valid_responses(
    response_log: DataFrame, keys: Sequence[str], content: Column
) -> DataFrame:
    """Return ``content`` and ``fetched_at`` from each key's latest response with non-null ``content``.

    Partial aggregation keeps one response per key in each task before the shuffle, regardless of the request count.
    """
    valid_responses = with_expensive_columns(response_log, {"content": content}).filter(
        col("content").isNotNull()
    )
    return valid_responses.groupBy(*keys).agg(
        max_by("content", _fetch_order()).alias("content"),
        F.max("fetched_at").alias("fetched_at"),
    )


def parse_latest_valid_responses(
    response_log: DataFrame, key: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse each key's latest valid response containing an array, materializing the result in scratch storage.

    ``parse`` must map each log row to one or more rows that keep the key, ``fetch_id`` and ``fetched_at`` and add an
    ``is_readable`` flag. The first iteration parses only the latest response per key, skipping error responses and
    obviously truncated ones. Keys that fail to parse fall back to older responses. The total number attempted
    doubles with each iteration, so even a long series of failures needs few iterations.
    """
    pending = responses = response_log.filter(may_have_list("body"))
    results, num_attempted = [], 0
    while True:
        batch_size = max(num_attempted, 1)
        # Select candidates by key and fetch time first to avoid shuffling the bodies of superseded responses.
        candidates, _ = split_by_bloom_filter(
            pending, _get_latest_n(pending.drop("body"), key, batch_size), "fetch_id"
        )
        parsed = materialize(
            parse(
                _get_latest_n(repartition_for_fanout(candidates, key), key, batch_size)
            ),
            "answers",
        )
        valid = parsed.filter(col("is_readable"))
        failed = parsed.filter(~col("is_readable"))
        if batch_size > 1:
            latest_valid_ids = valid.groupBy(key).agg(
                F.max(_fetch_order())["fetch_id"].alias("fetch_id")
            )
            valid = lookup_join(
                valid, latest_valid_ids.drop(key), ["fetch_id"], "left_semi"
            )
            failed = failed.join(latest_valid_ids, key, "left_anti")
        results.append(valid.drop("is_readable", "fetch_id"))
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, results)
        oldest_attempted = failed.groupBy(key).agg(
            F.min(_fetch_order()).alias("reached")
        )
        pending = lookup_join(
            responses,
            oldest_attempted,
            [key],
            "left_semi",
            _fetch_order() < col("reached"),
        )
        num_attempted += batch_size


def deal_entries(
    answers: DataFrame, path: Sequence[str], entry_schema: str
) -> DataFrame:
    """Explode each response's JSON array at ``path`` into rows with a 1-based ``position`` and a parsed ``entry``.

    A response with no entries yields one row with both columns null; ``is_readable`` distinguishes an empty array
    from a missing one. A single task validates each response and splits its array. The entries are then repartitioned
    as raw text, so a long history is parsed, and later read, in parallel.
    """
    arrays = with_expensive_columns(
        answers, {"entries": split_json_array("body", path)}
    )
    metadata_columns = [name for name in answers.columns if name != "body"]
    # Compute the flag before exploding: referencing the array afterwards would make Spark copy it into every row.
    arrays = arrays.withColumn("is_readable", col("entries").isNotNull())
    exploded = arrays.select(
        *metadata_columns,
        "is_readable",
        posexplode_outer("entries").alias("place", "text"),
    )
    repartitioned = repartition_for_fanout(
        exploded, "fetch_id", floor(col("place") / ENTRIES_PER_CHUNK)
    )
    entry = parse_entry("text", entry_schema).alias("entry")
    return repartitioned.select(
        *metadata_columns, "is_readable", (col("place") + 1).alias("position"), entry
    )


def get_failed_responses(
    response_log: DataFrame, key: str, is_valid: Column
) -> DataFrame:
    """Return invalid responses with their likely failure reason, so that the requests can be retried."""
    body = col("body")
    reason = (
        when(body.isNull() | (trim(body) == ""), "empty")
        .when(is_json(body), "unexpected_content")
        .otherwise("not_json")
    )
    request_key = col(key).alias("request_key")
    return response_log.filter(~is_valid).select(
        "fetch_id", request_key, "fetched_at", reason.alias("reason")
    )


def _fetch_order() -> Column:
    return struct("fetched_at", "fetch_id")


def _get_latest_n(answers: DataFrame, key: str, n: int) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy(key).orderBy(desc("fetched_at"), desc("fetch_id"))
    )
    return answers.withColumn("age", recency_rank).filter(col("age") <= n).drop("age")
