"""Keeping stored entries in order: repeats merged, the people they name listed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import json as J
from cairn.functions.text import trim_space
from cairn.operators.ranking import rank_within


def _plain(text: Column) -> Column:
    """Text as it is compared: without outer white space, in lower case."""
    return F.lower(trim_space(text))


def merge_repeated_entries(entries: DataFrame, merged_at: Column) -> DataFrame:
    """Live entries that a tenant saved more than once with one type, merged into the oldest of them.

    Texts are compared without case and outer white space; empty ones never repeat. Returns one row per entry:
    id, user_id, merged_into (the entry kept in its place, else NULL), tags (a kept entry gets those of all its
    repeats, in order) and deleted_at (``merged_at`` for a merged entry).
    """
    text = _plain(F.col("content_text"))
    key = F.when(F.col("deleted_at").isNull() & (text != ""), F.sha2(text, 256))
    rows = entries.select("id", "user_id", "record_type", "tags", "deleted_at", key.alias("text_key"),
                          F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id").alias("entry"))
    same = ["user_id", "record_type", "text_key"]
    # Checkpointed, so that the join below can split the rows of a text saved very often.
    repeated = (rows.where("text_key IS NOT NULL").withColumn("tag", F.explode_outer("tags"))
                .groupBy(*same).agg(F.min("entry").alias("first"), F.max("entry").alias("last"),
                                    F.sort_array(F.collect_set("tag")).alias("all_tags"))
                .where("first != last").select(*same, F.col("first.id").alias("kept"), "all_tags").checkpoint())
    merged = F.col("kept") != F.col("id")
    return rows.join(repeated, same, "left").select(
        "id", "user_id", F.when(merged, F.col("kept")).alias("merged_into"),
        F.when(F.col("kept") == F.col("id"), F.col("all_tags")).otherwise(F.col("tags")).alias("tags"),
        F.when(merged, merged_at).otherwise(F.col("deleted_at")).alias("deleted_at"))


def people_directory(entries: DataFrame) -> DataFrame:
    """Everyone whom a tenant's live thoughts, interactions and contacts name, with counts and times.

    Names that differ only in case or outer white space are one person. An entry counts once per person.
    """
    payload = F.col("parsed")
    names = (F.when(F.col("record_type") == "note.thought", J.string_elements(J.field(payload, "people")))
             .when(F.col("record_type") == "crm.interaction", F.array(J.as_string(J.field(payload, "person_name"))))
             .when(F.col("record_type") == "crm.contact", F.array(J.as_string(J.field(payload, "name")))))
    written = J.as_string(J.field(payload, "interaction_date"))
    met_on = F.when((F.col("record_type") == "crm.interaction") & written.rlike(r"^\d{4}-\d{2}-\d{2}\z"),
                    written.try_cast("date"))
    named = (entries.where(F.col("deleted_at").isNull()
                           & F.col("record_type").isin("note.thought", "crm.interaction", "crm.contact"))
             .select("user_id", "record_type", "created_at", J.parse("payload").alias("parsed"))
             .where(J.is_object(payload))
             .select("user_id", "record_type", "created_at", met_on.alias("met_on"),
                     F.explode(F.array_distinct(F.transform(names, _plain))).alias("person"))
             .where("person != ''"))
    return named.groupBy("user_id", "person").agg(
        F.count_if(F.col("record_type") == "note.thought").alias("thoughts"),
        F.count_if(F.col("record_type") == "crm.interaction").alias("interactions"),
        F.count_if(F.col("record_type") == "crm.contact").alias("contacts"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
        F.max("met_on").alias("last_interaction"))


def list_action_items(entries: DataFrame) -> DataFrame:
    """Everything that a tenant's live thoughts and promised follow-ups say is to be done, with the people concerned.

    Items and people that differ only in case or outer white space are one. Returns user_id, rank (latest noted
    first), item, times (entries with the item), first_noted, last_noted and people in order.
    """
    payload = F.col("parsed")
    thought = F.col("record_type") == "note.thought"
    promised = (F.col("record_type") == "crm.interaction") & J.as_boolean(J.field(payload, "follow_up_needed"))
    items = (F.when(thought, J.string_elements(J.field(payload, "action_items")))
             .when(promised, F.array(J.as_string(J.field(payload, "follow_up_notes")))))
    people = F.coalesce(F.when(thought, J.string_elements(J.field(payload, "people")))
                        .otherwise(F.array(J.as_string(J.field(payload, "person_name")))), F.array().cast("array<string>"))
    noted = (entries.where(F.col("deleted_at").isNull() & F.col("record_type").isin("note.thought", "crm.interaction"))
             .select("user_id", "record_type", "created_at", J.parse("payload").alias("parsed")).where(J.is_object(payload))
             .select("user_id", "created_at", F.transform(people, _plain).alias("people"),
                     F.explode(F.array_distinct(F.transform(items, _plain))).alias("item")).where("item != ''"))
    key = ["user_id", "item"]
    times = noted.groupBy(*key).agg(F.count(F.lit(1)).alias("times"), F.min("created_at").alias("first_noted"),
                                    F.max("created_at").alias("last_noted"))
    named = (noted.select(*key, F.explode("people").alias("person")).where("person != ''").distinct()
             .groupBy(*key).agg(F.sort_array(F.collect_list("person")).alias("people")))
    listed = times.join(named, key, "left").withColumn("people", F.coalesce("people", F.array().cast("array<string>")))
    return rank_within(listed, ["user_id"], "last_noted", [F.col("last_noted").desc(), F.col("item").asc()]).select(
        "user_id", "rank", "item", "times", "first_noted", "last_noted", "people")
