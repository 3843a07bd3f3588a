"""Tests for the raw source file readers. All malformed documents used here are synthetic."""

from __future__ import annotations

import gzip
import json
import math
import weakref
from xml.etree import ElementTree

import pytest
import yaml

from civic_metrics.operators.rejects import filter_accepted, rejects
from civic_metrics.plans.catalogue.jobs import (
    publish_catalogue_delivery,
    publish_flat_catalogue,
)
from civic_metrics.session import temporary_settings
from civic_metrics.sinks.output import OutputFolder
from civic_metrics.sources import delimited, quoting, tables, text_files, yaml_markup
from civic_metrics.sources.delimited import read_delimited, read_string_columns
from civic_metrics.sources.endpoints import FORUM_POSTS, FORUM_USERS
from civic_metrics.sources.file_order import with_file_order
from civic_metrics.sources.json_pages import explode_page_records, parse_pages
from civic_metrics.sources.landed_files import list_files, scan_text
from civic_metrics.sources.stretches import find_split_offsets
from civic_metrics.sources.xml_markup import scan_block
from civic_metrics.sources.xml_rows import parse_in_segments, read_xml_rows, with_cells
from civic_metrics.sources.yaml_documents import (
    parse_in_parts,
    read_yaml_lists,
    read_yaml_records,
    with_records,
)
from tests.support.by_hand import group_by
from tests.support.tables import (
    as_tuples,
    assert_same_rows,
    list_scratch_names,
    write_files,
    write_tables,
)

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "0",
}


def test_delimited_columns_are_resolved_by_header(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}Extra\tCards Issued\tCODE\r\nx\t12\t007\r\ny\tmany\tNA\r\nz\t\t""\r\nshort\r\n'
    path = write_files(tmp_path, {"a.tsv": text})
    df = read_delimited(
        spark,
        path,
        "code STRING, cards LONG, spare INT",
        "\t",
        {"cards": "Cards Issued"},
        ["spare"],
    )
    assert_same_rows(
        df,
        [("007", 12, None), ("NA", None, None), ("", None, None), (None, None, None)],
    )
    all_columns_df = read_delimited(spark, path, "code STRING", "\t", keep_others=True)
    assert all_columns_df.columns == ["code", "Extra", "Cards Issued"]
    with pytest.raises(ValueError, match="no column 'cards'"):
        read_delimited(spark, path, "code STRING, cards LONG", "\t")


def test_headers_are_resolved_per_file(spark, tmp_path):
    path = write_files(tmp_path, {"1.csv": "a,b\n1,2\n", "2.csv": "B,c,a\n4,5,3\n"})
    assert as_tuples(read_delimited(spark, path, "a INT, b INT", keep_others=True)) == [
        (1, 2, None),
        (3, 4, "5"),
    ]
    with pytest.raises(ValueError, match="no column 'c'"):
        read_delimited(spark, path, "c INT")


@pytest.mark.parametrize("settings", [{}, SMALL_SPLITS], ids=["whole", "split"])
def test_blank_rows_unescaped_quotes_and_newlines_parse_regardless_of_splits(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(quoting, "BLOCK_LINES", 7)
    records = {
        "\t\t": (None, None, None),
        '5" disk\t"two\nlines"\t3" more': ('5" disk', "two\nlines", '3" more'),
        "a\tb\tc": ("a", "b", "c"),
        '"' + '\r\n""\t' * 20 + '"\t\uffff\t"x"y': ('\r\n"\t' * 20, "\uffff", "xy"),
    }
    path = write_files(
        tmp_path,
        {"a.tsv": "a\tb\tc\n" + "".join(f"{record}\r\n\n" for record in records) * 100},
    )
    with temporary_settings(spark, settings):
        assert (
            scan_text(spark, list_files(spark, path)).rdd.getNumPartitions() > 1
        ) == bool(settings)
        for one_task_bytes in (2**20, 0):
            monkeypatch.setattr(delimited, "ONE_TASK_BYTES", one_task_bytes)
            rows = sorted(
                read_delimited(
                    spark, path, "seq LONG, a STRING, b STRING, c STRING", "\t"
                ).collect()
            )
            assert ([row[1:] for row in rows], rows[-1].seq) == (
                list(records.values()) * 100,
                2900,
            )
            assert_same_rows(
                read_string_columns(spark, path, "\t"), list(records.values()) * 100
            )


def test_exact_header_match_takes_precedence_and_ambiguous_match_raises(
    spark, tmp_path
):
    path = write_files(tmp_path, {"a.csv": "Alfa,ALFA,beta\n999,5,1\n"})
    assert read_delimited(spark, path, "ALFA INT, BETA INT").collect() == [(5, 1)]
    assert read_string_columns(spark, path).first().asDict() == {
        "Alfa": "999",
        "ALFA_2": "5",
        "beta": "1",
    }
    with pytest.raises(ValueError, match="several columns that could be 'alfa'"):
        read_delimited(spark, path, "alfa INT")
    with pytest.raises(ValueError, match="no column 'BETA'"):
        read_delimited(spark, path, "BETA INT", exact=["BETA"])


def test_read_without_seq_avoids_shuffle_and_scratch_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "ONE_TASK_BYTES", 0)
    path = write_files(
        tmp_path, {"a.csv": "n,text\n" + "".join(f'{i},"a,b"\n' for i in range(1000))}
    )
    scratch_before = list_scratch_names(spark)
    with temporary_settings(spark, SMALL_SPLITS):
        df = read_delimited(spark, path, "n INT, text STRING")
        assert sorted(df.collect()) == [(i, "a,b") for i in range(1000)]
        assert df.rdd.getNumPartitions() > 5
    assert list_scratch_names(spark) == scratch_before
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_reads_multiline_headers_and_data_rows_identical_to_headers(spark, tmp_path):
    files = {
        "1.csv": "a,b\nb,a\n",
        "2.csv": "b,a\nb,a\n",
        "3.csv": '\N{BYTE ORDER MARK}"x\ny",a,b\n0,1,2',
    }
    df = read_delimited(
        spark, write_files(tmp_path, files | {"4.csv": "a,b"}), "a STRING, b STRING"
    )
    assert as_tuples(df) == [("1", "2"), ("a", "b"), ("b", "a")]


def test_only_blocks_with_multiline_fields_are_concatenated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quoting, "BLOCK_LINES", 10)
    monkeypatch.setattr(delimited, "ONE_TASK_BYTES", 0)
    line_counts = []
    original_join = quoting._join_lines
    monkeypatch.setattr(
        quoting,
        "_join_lines",
        lambda df: line_counts.append(df.count()) or original_join(df),
    )
    values = [*["a"] * 295, "b\n" * 35, *["c"] * 300, "d\ne", *["f"] * 300]
    path = write_files(
        tmp_path, {"a.csv": "text\n" + "".join(f'"{value}"\n' for value in values)}
    )
    assert [
        text
        for _, text in sorted(
            read_delimited(spark, path, "seq LONG, text STRING").collect()
        )
    ] == values
    assert line_counts == [80]


def test_reads_special_filenames_and_skips_metadata_temp_and_empty_files(
    spark, tmp_path
):
    names = [
        ".c",
        "03:30.txt",
        "[x]{y}*?.txt",
        "_b.TXT",
        "_in/_a b%41.json",
        "_packed.gz",
        "a\\b",
        "è#.txt",
    ]
    files = {
        name: gzip.compress(name.encode()) if name.endswith(".gz") else name
        for name in names
    }
    ignored = dict.fromkeys(
        ["_SUCCESS", "_temporary/0/part", ".gone.crc", "big._COPYING_"], "no data"
    ) | {"empty": ""}
    listing = list_files(spark, write_files(tmp_path, files | ignored))
    rows = sorted(
        with_file_order(scan_text(spark, listing), listing)
        .select("seq", "file", "text")
        .collect()
    )
    assert [row[1:] for row in rows] == list(zip(names, names))


@pytest.mark.parametrize("one_task_bytes", [2**20, 0])
def test_unterminated_quote_raises_with_filename(
    spark, tmp_path, monkeypatch, one_task_bytes
):
    monkeypatch.setattr(delimited, "ONE_TASK_BYTES", one_task_bytes)
    path = write_files(
        tmp_path, {"cut.csv": 'a\n"one\ntwo\n', "whole.csv": 'a\n"three"\n'}
    )
    with pytest.raises(Exception, match="cut.csv ends inside a quoted cell"):
        read_delimited(spark, path, "a STRING").collect()


def test_seq_follows_filename_and_line_order_across_splits(spark, tmp_path):
    lines = {
        "a b+c/1.txt": range(3),
        "a b+c/2.txt": range(3, 2000),
        "z è/1.txt": range(2000, 2100),
    }
    files = {
        name: "".join(f"{number}\n" for number in numbers)
        for name, numbers in lines.items()
    }
    path = write_files(tmp_path / "z è", files)
    with temporary_settings(spark, SMALL_SPLITS):
        listing = list_files(spark, path)
        rows = sorted(
            with_file_order(scan_text(spark, listing), listing)
            .select("seq", "text", "file")
            .collect()
        )
    assert [row.seq for row in rows] == list(range(1, 2101))
    expected = [(name, number) for name, numbers in lines.items() for number in numbers]
    assert [(row.file, int(row.text)) for row in rows] == expected


def test_single_file_document_table_is_repartitioned_to_default_parallelism(
    spark, sample_dir, monkeypatch
):
    base_df = tables.read_table(spark, sample_dir, "migration_feeds")
    monkeypatch.setattr(tables, "SPREAD_MIN_BYTES", 1)
    df = tables.read_table(spark, sample_dir, "migration_feeds")
    assert (base_df.rdd.getNumPartitions(), df.rdd.getNumPartitions()) == (
        1,
        spark.sparkContext.defaultParallelism,
    )
    assert_same_rows(df, base_df)


def _make_pages_df(spark, endpoint, bodies):
    rows = [
        (page_id, endpoint.name, None, None, body)
        for page_id, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, tables.SCHEMAS["api_pages"])


def test_page_body_must_be_exactly_one_json_value(spark):
    bodies_by_status = {
        "malformed": [
            *[None, "", " ", "[{}", "[{}]]", "[{}] x", "[{}],[{}]", "{}]"],
            *["[{},]", "[NaN]", "[{'a':1}]", '["\n"]'],
            *['[{}]],"x":[1', '[{}]],"_complete":true}', '[{}]],"forum_users":[[{}]'],
        ],
        "no_list": ["null", "7", '"[]"', '{"errors":[1]}', '{"a":1,"a":2}'],
        "empty": ["[]", " [ ]\n"],
        "ok": ["[{}]", "[null]", "[1]", '[{"id":1,"id":2}]'],
    }
    expected = [
        (body, status) for status, bodies in bodies_by_status.items() for body in bodies
    ]
    pages_df = _make_pages_df(spark, FORUM_USERS, [body for body, _ in expected])
    rows = parse_pages(pages_df, FORUM_USERS).orderBy("page_id").collect()
    assert [
        (body, row.status) for (body, _), row in zip(expected, rows, strict=True)
    ] == expected


def test_record_type_mismatch_does_not_drop_page(spark):
    body = '{"latest_posts":[{"id":1,"reads":"lots"},"oops",{"id":2,"reads":5,"actions_summary":{}}]}'
    records_df = explode_page_records(
        _make_pages_df(spark, FORUM_POSTS, [body]), FORUM_POSTS
    )
    expected = [(0, 1, None), (1, None, None), (2, 2, 5)]
    assert (
        as_tuples(records_df.select("position", "record.id", "record.reads"))
        == expected
    )


@pytest.mark.parametrize("block_bytes", [1, 200, 2**20])
def test_xml_rows_match_full_parse_for_any_block_size(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", block_bytes)
    rows = "".join(
        f"""<RIGA n='{n}>'><ROWNUM>{n}</ROWNUM><C NAME="x/>">FORLÌ&#13;&#8364;</C><RIGA><RIGA/></RIGA>
        <B><![CDATA[</RIGA><RIGA> <!-- ]]></B></RIGA><!-- <RIGA><A>hidden</A></RIGA> <![CDATA[ --><?pi <RIGA/> ?><E/>"""
        for n in range(30)
    )
    template = (
        '<?xml version="1.0" encoding="{}"?>\n<!-- <A> --><SET a="1">'
        + rows
        + "</SET>\n<!-- end -->"
    )
    valid = {
        f"{encoding}.xml": template.format(encoding).encode(encoding)
        for encoding in ("ISO-8859-1", "UTF-16", "UTF-8")
    }
    valid |= {
        "entity.xml": b'<!DOCTYPE S [<!ENTITY e "<A>1</A>">]><S xmlns:n="u">'
        + b"<n:R>&e;</n:R>" * 30
        + b"</S>",
        "none.xml": b"\xef\xbb\xbf<S/>",
    }
    invalid = {
        "crossed.xml": f"<S>{rows}<R></B>{rows}</S>",
        "cut.xml": f"<S>{rows}",
        "two.xml": f"<S>{rows}</S><S/>",
    }
    with temporary_settings(
        spark, SMALL_SPLITS | {"spark.sql.files.maxPartitionBytes": "5000"}
    ):
        df = read_xml_rows(spark, write_files(tmp_path, valid | invalid))
    expected = [
        (
            name,
            row.tag,
            {cell.get("NAME") or cell.tag: (cell.text or "").strip() for cell in row},
        )
        for name, document in sorted(valid.items())
        for row in ElementTree.fromstring(document)
    ]
    actual = (
        with_cells(filter_accepted(df))
        .orderBy("seq")
        .select("seq", "file", "row_tag", "cells")
        .collect()
    )
    assert actual == [(seq, *row) for seq, row in enumerate(expected, start=1)]
    assert sorted(row.file for row in rejects(df).collect()) == sorted(invalid)


def test_xml_document_is_split_at_row_boundaries():
    blocks = [
        b"<?xml version='1.0'?><S><R/><R>",
        b"<A>1</A><!--",
        b"<R></R>--></R><R>",
        b"<A/>",
        b"</R></S>",
    ]
    assert find_split_offsets(map(scan_block, blocks)) == [24, None, 14, None, 4]


def test_xml_in_multibyte_encodings_is_split_and_matches_utf8_result(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 300)
    # In Shift_JIS, U+30BE ends with the byte for "]". In UTF-16, U+043C contains the byte for "<".
    rows = "".join(
        f"<行 a='ー'><B><![CDATA[ゾ]><行>{i}]]></B><C NAME='м'>м</C></行>"
        for i in range(100)
    )
    template = '<?xml version="1.0" encoding="{}"?><表>' + rows + "</表>"
    splittable_encodings = (
        "UTF-8",
        "Shift_JIS",
        "EUC-JP",
        "GB18030",
        "UTF-16",
        "UTF-16BE",
        "UTF-32",
    )
    files = {
        name: template.format(name).encode(name)
        for name in (*splittable_encodings, "ISO-2022-JP")
    }
    # The two UTF-16 bytes for "<" appear across the boundary between these two characters.
    files["misleading"] = (
        template.format("UTF-16").replace("</行>", "</行>\u3c41\u4e00").encode("UTF-16")
    )
    with temporary_settings(
        spark, SMALL_SPLITS | {"spark.sql.files.maxPartitionBytes": "5000"}
    ):
        parsed_df = parse_in_segments(
            spark, list_files(spark, write_files(tmp_path, files))
        )
    segments = group_by(
        parsed_df.orderBy("stretch").collect(), lambda segment: segment.file
    )
    rows_by_file = {
        name: [row for segment in group for row in segment.parsed.rows]
        for name, group in segments.items()
    }
    assert len(rows_by_file["UTF-8"]) == 100 and rows_by_file == dict.fromkeys(
        files, rows_by_file["UTF-8"]
    )
    assert min(len(segments[name]) for name in splittable_encodings) > 15


def test_xml_external_entities_are_not_resolved(spark, tmp_path):
    write_files(tmp_path, {"private.txt": "hidden"})
    xml = f'<!DOCTYPE ROW [<!ENTITY e SYSTEM "file://{tmp_path}/private.txt">]><ROW><A>&e;</A></ROW>'
    assert (
        with_cells(spark.createDataFrame([(xml,)], ["row_xml"])).first().cells is None
    )


def test_yaml_scalars_are_preserved_and_anchors_are_resolved(spark):
    body = """
    - &first {code: 007, flags: [no, ~, '', "null", 2020-01-01T00:30:00+01:00], score: 1e3, ignored: [1]}
    - {<<: *first, code: 0x1F, score: -.INF}
    - {flags: oops, score: high}
    - just text
    """
    df = with_records(
        spark.createDataFrame([(body,)], ["body"]),
        "code STRING, flags ARRAY<STRING>, score DOUBLE",
    )
    flags = ["no", None, "", "null", "2020-01-01T00:30:00+01:00"]
    assert df.first().records == [
        ("007", flags, 1000.0),
        ("0x1F", flags, -math.inf),
        (None, None, None),
        None,
    ]


def test_reads_deeply_nested_yaml(spark):
    body = "registrati: [{ipa: a, deep: " + "[" * 20_000 + "]" * 20_000 + "}]"
    df = with_records(
        spark.createDataFrame([(body,)], ["body"]), "ipa STRING", "registrati"
    )
    assert df.first().records == [("a",)]


def test_large_yaml_lists_parsed_in_blocks_match_full_parse(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 1)
    items = "".join(f"- code: |+\n    {i}\n\n" for i in range(100))
    files = {
        "1.yml": f"{items}- code: |\n    end",
        "2.yml": f"---\n- &first {{code: again}}\n{items}- *first\n",
        "3.yml": '- code: "one\n- code: two"\n',
        "4.yml": f"{items}- {{code: [\n",
    }
    with temporary_settings(spark, SMALL_SPLITS):
        assert (
            text_files.scan_blocks(
                spark, list_files(spark, write_files(tmp_path, files)), "\n- "
            ).count()
            > 300
        )
    df = read_yaml_lists(spark, str(tmp_path), "code STRING")
    expected = [
        entry["code"]
        for name in list(files)[:3]
        for entry in yaml.safe_load(files[name])
    ]
    assert sorted(filter_accepted(df).select("seq", "record.code").collect()) == list(
        enumerate(expected, start=1)
    )
    assert rejects(df).collect() == [("4.yml",)]


@pytest.mark.parametrize("block_bytes", [1, 150])
def test_indented_flow_style_and_aliased_lists_are_parsed_in_parts(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", block_bytes)
    entries = [
        {"code": f'{i}, "it\'s" ]}} #[', "tags": ["- a", f"b\n- {i}"]}
        for i in range(60)
    ]
    items = "".join(f"- code: c{i}\n" for i in range(60))
    aliased_items = f"- &base {{code: a, tags: &tags [x]}}\n{items}- &next {{<<: *base, code: b}}\n{items}- *next\n"
    valid = {
        "aliased": f"{aliased_items}- tags: &tags [y]\n{items}- {{code: z, tags: *tags}}\n",
        "commented": "--- [ # it's, [\n"
        + " {code: 5\" d'arc, tags: ['a'', ]', b#c]}, # ], \"\n" * 60
        + "]\n",
        "dashes": "-\n  code: a\n  tags:\n  - b\n" * 60,
        "flow": yaml.safe_dump(entries + entries[:9], default_flow_style=True),
        "indented": "# note\n---\n"
        + "".join(f"  {line}\r\n" for line in yaml.safe_dump(entries).splitlines()),
        "json": json.dumps(entries, separators=(",", ":")),
        "quoted": f'{items}- code: "{items}"\n{items}',
    }
    invalid = {
        "cut": valid["json"][:-9],
        "ended": f"{items}...\n{items}",
        "unknown": f"{items}- *late\n{items}- &late a\n",
    }
    schema = "code STRING, tags ARRAY<STRING>"
    with temporary_settings(
        spark, SMALL_SPLITS | {"spark.sql.files.maxPartitionBytes": "3000"}
    ):
        parsed_df = parse_in_parts(
            spark, list_files(spark, write_files(tmp_path, valid | invalid)), schema
        )
    parts = group_by(parsed_df.orderBy("place").collect(), lambda part: part.file)
    for name, _, expected in with_records(
        spark.createDataFrame(valid.items(), ["name", "body"]), schema
    ).collect():
        assert [record for part in parts[name] for record in part.records] == expected
        assert len(parts[name]) > (1 if name == "quoted" else 5)
    assert {
        name
        for name, group in parts.items()
        if any(part.records is None for part in group)
    } == set(invalid)


def test_yaml_blocks_parsed_during_scan_match_full_parse(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 150)
    monkeypatch.setattr(text_files, "ONE_TASK_BYTES", 0)
    items = "".join(f"- code: è{i}\n" for i in range(150))
    valid = {
        "aliased": f"- &first {{code: again}}\n{items}- *first\n",
        "flow": json.dumps(yaml.safe_load(items)),
        "indented": "---\n" + "".join(f"  {line}\r\n" for line in items.splitlines()),
        "plain": items,
        "quoted": f'{items}- code: "{items[:300]}"\n{items}',
        "short": "- code: alone",
        "short-flow": "[{code: a}, {code: b}]",
    }
    invalid = {"cut": f"{items}- {{code: [\n", "mapping": "code: a\n"}
    with temporary_settings(spark, SMALL_SPLITS):
        df = read_yaml_lists(
            spark, write_files(tmp_path, valid | invalid), "code STRING"
        )
    expected = [
        entry["code"] for text in valid.values() for entry in yaml.safe_load(text)
    ]
    assert sorted(filter_accepted(df).select("seq", "record.code").collect()) == list(
        enumerate(expected, start=1)
    )
    assert sorted(rejects(df).collect()) == [(name,) for name in invalid]


def test_missing_pyyaml_raises_import_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(yaml_markup, "yaml", None)
    with pytest.raises(ImportError, match="PyYAML"):
        read_yaml_records(
            spark, write_files(tmp_path, {"list.yml": "- code: a\n"}), "code STRING"
        )


def test_malformed_yaml_file_fails_directory_read_with_filename(spark, tmp_path):
    path = write_files(
        tmp_path, {"good.yml": "- code: a\n", "bad.yml": "- {code: 'b\n"}
    )
    with pytest.raises(Exception, match="No readable list of records in .*bad.yml"):
        read_yaml_records(spark, path, "code STRING").collect()


@pytest.fixture
def little_parsed_at_once(spark, monkeypatch):
    """Read each file in one task and fail if it holds parsed objects for more than 5 MB of YAML at once."""

    def with_memory_limit(parse, result_type: type):
        tracked_results = []

        def parse_and_track(text, *args, **kwargs):
            result = type("Watched", (result_type,), {})(parse(text, *args, **kwargs))
            tracked_results.append((weakref.ref(result), len(text)))
            if sum(size for ref, size in tracked_results if ref() is not None) > 5e6:
                raise MemoryError("Too much parsed YAML is held at once.")
            return result

        return parse_and_track

    monkeypatch.setattr(
        yaml_markup, "parse_part", with_memory_limit(yaml_markup.parse_part, dict)
    )
    monkeypatch.setattr(
        yaml_markup, "parse_list", with_memory_limit(yaml_markup.parse_list, list)
    )
    monkeypatch.setattr(text_files, "ONE_TASK_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


@pytest.fixture
def long_catalogue(tmp_path):
    """Return a directory with a 10 MB YAML list of 1,000 entries whose slugs are zero-padded sequence numbers."""
    entries = "".join(f"- slug: '{seq:010000}'\n" for seq in range(1, 1001))
    return write_files(tmp_path / "delivery", {"catalogue.yml": entries})


def test_large_yaml_list_is_parsed_with_bounded_memory(
    spark, long_catalogue, little_parsed_at_once
):
    df = filter_accepted(
        read_yaml_lists(spark, long_catalogue, "slug STRING")
    ).selectExpr("seq", "int(record.slug)")
    assert sorted(df.collect()) == [(seq, seq) for seq in range(1, 1001)]


def test_yaml_document_batch_is_parsed_with_bounded_memory(
    spark, little_parsed_at_once
):
    documents_df = spark.range(100, numPartitions=1).selectExpr(
        "id", "'- code: ' || lpad(id, 100000, '0') AS body"
    )
    parsed_df = with_records(documents_df, "code INT").select("id", "records.code")
    assert parsed_df.collect() == [(i, [i]) for i in range(100)]


def test_large_catalogue_is_flattened_with_bounded_memory(
    spark, long_catalogue, output_dir, little_parsed_at_once
):
    flat_df = publish_flat_catalogue(spark, long_catalogue, output_dir)
    assert sorted(flat_df.selectExpr("int(slug)").collect()) == [
        (seq,) for seq in range(1, 1001)
    ]


def test_large_delivery_is_published_with_bounded_memory(
    spark, tmp_path, long_catalogue, little_parsed_at_once
):
    output = OutputFolder(spark, str(tmp_path / "store"))
    raw_dir = write_tables(tmp_path / "raw", admin_registry=[])
    publish_catalogue_delivery(spark, long_catalogue, output.root, raw_dir)
    published_df = output.read("software_catalogue").selectExpr("seq", "int(slug)")
    assert sorted(published_df.collect()) == [(seq, seq) for seq in range(1, 1001)]
