"""Topics for thoughts saved without any, voted for by the most similar thoughts that have some."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cairn.functions import json as J
from cairn.functions.text import trim_space
from cairn.operators.similarity import cosine_topk

NEIGHBOURS = 10
MOST_TOPICS = 3
UNKNOWN = "uncategorized"


def _thoughts(entries: DataFrame) -> DataFrame:
    """Live thoughts with a JSON object as payload, and their distinct topics in lower case."""
    payload = J.parse(F.col("payload"))
    live = entries.where((F.col("record_type") == "note.thought") & F.col("deleted_at").isNull() & J.is_object(payload))
    given = F.coalesce(J.string_elements(J.field(payload, "topics")), F.array().cast("array<string>"))
    topics = F.array_distinct(F.filter(F.transform(given, lambda t: F.lower(trim_space(t))), lambda t: t != ""))
    return live.select("id", "user_id", "embedding", topics.alias("topics"))


def assign_topics(entries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """id, user_id and topics of every live thought without topics.

    Of the `neighbours` most similar thoughts of its tenant that have topics, each votes once for each of its own.
    The three with most votes are taken, equal ones in binary order. A thought without neighbours is uncategorized.
    """
    thoughts = _thoughts(entries)
    without = thoughts.where(F.size("topics") == 0)
    known = thoughts.where(F.size("topics") > 0)
    # Twice as many, as similarities that differ by rounding alone count as equal and go by id.
    queries = without.select("user_id", F.col("id").alias("qid"), F.col("embedding").alias("qvec"), F.lit(-2.0).alias("threshold"),
                             F.lit(2 * neighbours).alias("k"))
    near = cosine_topk(queries, known.select("user_id", F.col("id").alias("cid"), F.col("embedding").alias("cvec")), ["user_id"])
    order = Window.partitionBy("qid").orderBy(F.desc(F.round("similarity", 9)), "cid")
    voters = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours)
    votes = (voters.join(known.select(F.col("id").alias("cid"), F.explode("topics").alias("topic")), "cid")
             .groupBy("qid", "topic").agg(F.count("*").alias("n")))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "topic")))
    best = votes.groupBy(F.col("qid").alias("id")).agg(F.slice(ranked, 1, MOST_TOPICS)["topic"].alias("topics"))
    return without.drop("topics").join(best, "id", "left").select(
        "id", "user_id", F.coalesce("topics", F.array(F.lit(UNKNOWN))).alias("topics"))


def with_topics(entries: DataFrame, assigned: DataFrame) -> DataFrame:
    """The entries with assigned topics in their payload and among their tags."""
    found = entries.join(assigned.select("id", F.col("topics").alias("new_topics")), "id", "left")
    fields = F.from_json("payload", "map<string,variant>")
    kept = F.map_filter(fields, lambda name, _: name != "topics")
    payload = F.to_json(F.map_concat(kept, F.create_map(F.lit("topics"), F.parse_json(F.to_json("new_topics")))))
    new = F.col("new_topics").isNotNull()
    return found.withColumns({
        "payload": F.when(new, payload).otherwise(F.col("payload")),
        "tags": F.when(new, F.array_union(F.coalesce("tags", F.array().cast("array<string>")), "new_topics")).otherwise(F.col("tags")),
    }).select(*entries.columns)
