"""Chat member, channel and message metrics from raw API response pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from civic_metrics.functions.arrays import element_count
from civic_metrics.functions.dates import epoch_day, epoch_text_day, is_on_date
from civic_metrics.functions.numbers import total
from civic_metrics.operators.joins import create_values_df, union_all
from civic_metrics.operators.rejects import REJECTED
from civic_metrics.sources.endpoints import (
    CHAT_ENDPOINTS,
    CHAT_CHANNELS,
    CHAT_MEMBERS,
    CHAT_MESSAGES,
)
from civic_metrics.sources.json_pages import explode_all_records, explode_page_records

# Channels with no messages for more than this many days are candidates for archiving.
DORMANT_AFTER_DAYS = 90


def _is_open(channel: Column) -> Column:
    return channel.isNotNull() & ~channel["is_archived"].eqNullSafe(True)


def count_channel_records(pages: DataFrame, run_day: date) -> DataFrame:
    """Count records per channel and day, retaining `rejected` pages. Member pages are read only for `run_day`."""
    is_member_page = col("endpoint") == CHAT_MEMBERS.name
    channel = col(CHAT_CHANNELS.name)
    message = col(CHAT_MESSAGES.name)
    channel_id = when(message.isNotNull(), col("parent")).otherwise(channel["id"])
    day = coalesce(
        when(is_member_page, run_day),
        epoch_day(channel["created"]),
        epoch_text_day(message["ts"]),
    )
    return (
        explode_all_records(
            pages.where(~is_member_page | is_on_date("fetched_at", run_day)),
            *CHAT_ENDPOINTS,
        )
        .groupBy(channel_id.alias("channel"), day.alias("day"), REJECTED)
        .agg(
            count_if(is_member_page & (col("records") > 0)).alias("members"),
            count_if(_is_open(channel)).alias("openings"),
            count(message).alias("messages"),
            F.sum(element_count(message["replies"])).alias("replies"),
        )
    )


def daily_metrics(channel_counts: DataFrame, run_day: date) -> DataFrame:
    """Count new channels, messages and replies per day, for open channels only.

    The result always has a row for `run_day`, which holds the member count. Replies are attributed to the day
    of their parent message.
    """
    is_open = col("channel").isNotNull() & (
        F.sum("openings").over(Window.partitionBy("channel")) > 0
    )
    filtered_counts = (
        channel_counts.withColumn("is_open", is_open)
        .where(
            col("is_open") & (col("messages") > 0)
            | (col("openings") > 0)
            | (col("members") > 0)
        )
        .dropna(subset="day")
    )
    return (
        union_all(
            [
                filtered_counts,
                create_values_df(channel_counts.sparkSession, "day", [run_day]),
            ]
        )
        .groupBy("day")
        .agg(
            total("members").alias("num_registered_users"),
            total("openings").alias("num_channels"),
            total("messages", where=col("is_open")).alias("num_messages"),
            total("replies", where=col("is_open")).alias("num_replies"),
        )
    )


def summarise_channel_activity(pages: DataFrame, run_day: date) -> DataFrame:
    """Return message, author and reply counts, the last message date and a `dormant` flag per open channel.

    A timestamp identifies a message within its channel and is used to deduplicate refetched messages.
    """
    records = explode_page_records(pages, CHAT_MESSAGES).select(
        col("parent").alias("channel"), "record.*"
    )
    messages = (
        records.withColumn("day", epoch_text_day("ts"))
        .dropna(subset="day")
        .groupBy("channel", "user", "day", "ts")
        .agg(F.max(element_count("replies")).alias("replies"))
    )
    channel_stats = messages.groupBy("channel").agg(
        count("*").alias("messages"),
        count_distinct("user").alias("writers"),
        F.sum("replies").alias("replies"),
        F.max("day").alias("last_message"),
    )
    open_channels = explode_page_records(pages, CHAT_CHANNELS).where(
        _is_open(col("record"))
    )
    channel_ids = (
        open_channels.select(col("record.id").alias("channel")).dropna().distinct()
    )
    is_dormant = coalesce(
        datediff(lit(run_day), "last_message") > DORMANT_AFTER_DAYS, lit(True)
    )
    return (
        channel_ids.join(channel_stats, "channel", "left")
        .fillna(0)
        .withColumn("dormant", is_dormant)
    )
