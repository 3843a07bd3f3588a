"""Contributor metrics. Contributors are identified by an exact match on commit author name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    least,
    lit,
    lower,
    substring,
    trim,
    trunc,
)

from civic_metrics.functions.numbers import total
from civic_metrics.operators.graphs import connected_components
from civic_metrics.operators.joins import join_dimension
from civic_metrics.operators.sketches import estimate_distinct, find_frequent_items
from civic_metrics.operators.timeline import (
    count_first_and_last_seen,
    add_running_totals,
)
from civic_metrics.plans.code_hosting.activity import is_commit, filter_completed_days
from civic_metrics.storage import materialize


def get_authored_commits(activity: DataFrame, run_day: date) -> DataFrame:
    """Return `day` and `author_name` for commits with a non-null author on completed days."""
    commits = activity.where(is_commit() & col("author_name").isNotNull())
    return filter_completed_days(commits, run_day).select("day", "author_name")


def compute_contributor_turnover(commits: DataFrame) -> DataFrame:
    """Count first-seen and last-seen contributors per day, with a running total of contributors."""
    return add_running_totals(
        count_first_and_last_seen(commits, "author_name"),
        "day",
        {"contributors_so_far": "first_seen"},
    )


def estimate_contributors_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into commits and estimated distinct contributors per day, month, year and overall."""
    day = col("day").cast("string")
    periods = {
        "day": day,
        "month": substring(day, 1, 7),
        "year": substring(day, 1, 4),
        "all": lit("all"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(["events", "sketch"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.sum("events").alias("commits"), estimate_distinct().alias("contributors")
        )
    )


def find_dominant_committers(
    activity: DataFrame, min_share: float = 0.0015, tolerance: float = 0.0004
) -> DataFrame:
    """Find authors (such as bots) and repositories that account for roughly `min_share` or more of all commits."""
    commits = activity.where(is_commit()).select(
        col("author_name").alias("author"), "repo"
    )
    return find_frequent_items(commits, min_share, tolerance).withColumnsRenamed(
        {"item": "name", "estimate": "commits", "row_count": "total_commits"}
    )


def resolve_author_aliases(activity: DataFrame) -> DataFrame:
    """Map each author name to a canonical `person`.

    Names linked transitively by shared email addresses resolve to the lexicographically smallest name.
    """
    commits = activity.where(is_commit() & (trim("author_name") != ""))
    identities = commits.groupBy(
        "author_name", lower("author_email").alias("address")
    ).agg(count("*").alias("commits"))
    identities = materialize(identities, "author-addresses")

    # Linking each name to the smallest name for its email gives the same components as linking all pairs.
    with_email = identities.where(col("address") != "")
    min_names = with_email.groupBy("address").agg(
        F.min("author_name").alias("first_name")
    )
    edges = join_dimension(with_email, min_names, ["address"], "inner").select(
        "author_name", "first_name"
    )
    components = connected_components(edges).withColumnRenamed("node", "author_name")

    authors = (
        identities.groupBy("author_name")
        .agg(F.sum("commits").alias("commits"))
        .join(components, "author_name", "left")
    )
    authors = authors.withColumn("person", coalesce("root", "author_name"))
    people = authors.groupBy("person").agg(
        count("*").alias("aliases"), F.sum("commits").alias("person_commits")
    )
    return join_dimension(authors, people, ["person"]).select(
        "author_name", "person", "aliases", "commits", "person_commits"
    )


def count_people_by_month(commits: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count author names, distinct people and new people per month, using aliases from `resolve_author_aliases`."""
    active_authors = commits.select(
        trunc("day", "month").alias("month"), "author_name"
    ).distinct()
    people = (
        active_authors.join(aliases, "author_name")
        .groupBy("person", "month")
        .agg(count("*").alias("names"))
    )
    is_new = col("month") == F.min("month").over(Window.partitionBy("person"))
    return (
        people.withColumn("is_new", is_new)
        .groupBy("month")
        .agg(
            F.sum("names").alias("names"),
            count("*").alias("people"),
            count_if("is_new").alias("new_people"),
        )
    )


def compute_bus_factors(activity: DataFrame) -> DataFrame:
    """Compute each repository's `bus_factor`: the fewest contributors who together made over half of its commits."""
    commits = activity.where(is_commit()).dropna(subset=["repo", "author_name"])
    by_author = commits.groupBy("repo", "author_name").agg(
        count_distinct("record_id").alias("each")
    )
    # Group contributors into tiers by commit count. n commits produce fewer than sqrt(2n) tiers, so window
    # partitions stay small even for the largest repository.
    tiers = by_author.groupBy("repo", "each").agg(
        count("*").alias("authors"), F.sum("each").alias("commits")
    )

    repo_window = Window.partitionBy("repo")
    higher_tier_commits = F.sum("commits").over(
        repo_window.orderBy(desc("each"))
    ) - col("commits")
    commits_to_majority = (
        floor(F.sum("commits").over(repo_window) / 2) + 1 - higher_tier_commits
    )
    authors_needed = least(ceil(commits_to_majority / col("each")), "authors")
    return (
        tiers.withColumn("needed", authors_needed)
        .groupBy("repo")
        .agg(
            F.sum("commits").alias("commits"),
            F.sum("authors").alias("contributors"),
            (F.max("each") / F.sum("commits")).alias("top_share"),
            total("needed", where=col("needed") > 0).alias("bus_factor"),
        )
    )
