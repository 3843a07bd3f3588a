"""Helpers for building small test corpora. All text here is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "sh", "wh", "ed", "ly", "st", "ea"],
    "bb": ["eau", "é", "que", "ç", "oi", "ment", "aux", "è", "vi", "pa"],
    "cc": ["же", "ни", "ска", "ов", "щи", "ла", "ту", "бы", "ро", "мя"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "One\0two",
    "12345 !!!",
    "😀 naïve café 漢字。",
    "\ufeffmarked\n\n",
]


def prose(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words. The output is deterministic for the given arguments."""
    rng = random.Random(f"{seed} {lang}")
    separators = [" "] * 16 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    parts = [word + rng.choice(separators) for word in words]
    return "".join(parts).rstrip(" ,.\n") + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Create a multi-partition DataFrame with one document per text and IDs starting at 0."""
    rows = [
        (doc_id, text, "aa", f"site{doc_id}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def with_extra_columns(df, *names):
    """Add a literal column for each name, using the name as its value."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names])


def collect_by_id(df, key="doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_table_rows(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def read_sample_texts(corpus_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }


def write_corpus(corpus_dir, texts, labels=()) -> str:
    """Write the `documents` and `labels` tables as Parquet and return the directory path."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["aa"] * len(texts), pa.string()),
        "source": pa.array(
            [f"site{doc_id}" for doc_id in range(len(texts))], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), f"{corpus_dir}/documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)
