from pyspark.sql.functions import col

from civic_metrics.llm import frames
from civic_metrics.llm.frames import annotate, broadcast_if_small, deduplicate_by_key
from tests.llm.support import with_extra_columns


def test_deduplicates_by_id_and_drops_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (2, None),
        (3, None),
        (3, None),
        (None, "c"),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "row", "count", "a.b"
    )
    deduped_df = deduplicate_by_key(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, "a"),
        (2, "b"),
        (3, None),
    ]


def test_annotate_overwrites_only_columns_matching_output_names(spark):
    docs = with_extra_columns(
        spark.createDataFrame([(1,), (2,)], "doc_id int"), "doc", "note", "NEW"
    )
    annotations_df = spark.createDataFrame([(1, "noted")], "doc_id long, note string")
    result = annotate(docs, annotations_df, new=col("note"))
    assert sorted(map(tuple, result.collect())) == [
        (1, "doc", "note", "noted"),
        (2, "doc", "note", None),
    ]


def test_broadcasts_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 400)
    small_df = spark.range(10)
    large_df = spark.range(11)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
