"""Test whole-file and split reads of landing files, using synthetic data that is sometimes intentionally malformed."""

import csv
import io
import json
import os
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import pytest

from tests.helpers import (
    row_counts,
    to_local_path,
    make_raw_transactions,
    collect_rows,
    make_transaction,
    write_files,
)
from zoneflow.analytics import ingestion
from zoneflow.operators import records
from zoneflow.sources import file_parts, listing


@pytest.fixture(params=["whole", "in parts"])
def folder(request, landing):
    return landing if request.param == "whole" else replace(landing, part_bytes=7)


def count_published_messages(folder) -> Counter:
    messages = collect_rows(
        records.as_messages(folder.records(folder.files())), "path", "topic", "value"
    )
    return Counter(
        (
            path,
            (
                json.loads(value)["reason"]
                if topic == records.REJECTS_TOPIC
                else json.dumps(json.loads(value))
            ),
        )
        for path, topic, value in messages
    )


def random_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices([*'",\n', "\r\n", *"\\ é😀{}]x"], k=rng.randint(0, 5)))


def test_csv_records_are_parsed_with_per_file_headers(folder):
    rng = random.Random(2)
    files = {"ads_empty.csv": "", "ads_header.csv": "a,b\n"}
    expected = Counter()
    layouts = [
        ("ads_1.csv", "abc", "\n"),
        ("a b+c/ads_2.csv", "cab", "\r\n"),
        ("ads_3.csv", "aba", "\n"),
    ]
    for path, header, line_end in layouts:
        rows = [
            [random_edge_case_text(rng) for _ in range(rng.choice([0, 1, 3, 3, 3, 4]))]
            for _ in range(150)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows([[], list(header), *rows])
        files[path] = "\N{BYTE ORDER MARK}" + buffer.getvalue()
        for row in filter(None, rows):
            record = {
                name: (row + [""] * 3)[header.index(name)] or None for name in header
            }
            expected[
                path, "too_many_fields" if len(row) > 3 else json.dumps(record)
            ] += 1
    files["ads_plain.csv"] = "n,m\r\n" + '1,"a,b"\r\n' * 300 + "2"
    expected += {
        ("ads_plain.csv", '{"n": "1", "m": "a,b"}'): 300,
        ("ads_plain.csv", '{"n": "2", "m": null}'): 1,
    }
    write_files(folder.root, files)
    assert count_published_messages(folder) == expected


def test_json_array_files_are_fully_parsed_or_rejected(folder):
    rng = random.Random(3)
    posts = [
        {
            "content": random_edge_case_text(rng),
            "more": [{"n": n, random_edge_case_text(rng): {}}],
        }
        for n in range(40)
    ]
    valid = json.dumps(posts, indent=1)
    malformed = {
        "empty": "",
        "cut": valid[:-2],
        "object": '{"a": 1}',
        "number": '[{"a": 1}, 2, {}]',
        "tail": "[{}] x",
    }
    files = {
        f"social_posts_{name}.json": text
        for name, text in {"whole": valid, "none": " [ ] ", **malformed}.items()
    }
    write_files(folder.root, files)
    expected = Counter(("social_posts_whole.json", json.dumps(post)) for post in posts)
    assert count_published_messages(folder) == expected + Counter(
        (f"social_posts_{name}.json", "unreadable") for name in malformed
    )


def test_every_text_line_is_a_record(folder):
    write_files(
        folder.root,
        {"server_logs.txt": "[2024-03-01 09:00:00] a \r\n" * 100 + "\n b\t\r[x]\n"},
    )
    assert row_counts(
        records.log_rows(folder.records(folder.files())), "date", "content"
    ) == {
        ("2024-03-01", "[2024-03-01 09:00:00] a"): 100,
        ("", ""): 1,
        ("", "b"): 1,
        ("x]", "[x]"): 1,
    }


def test_corrupt_file_does_not_affect_other_files(folder):
    write_files(
        folder.root,
        {
            "ads_latin.csv": b"a\n\xe9t\xe9\n",
            "ads_quote.csv": 'a\n"x\n',
            "ads.csv": "a\n1\n",
        },
    )
    message_counts = count_published_messages(folder)
    assert (
        message_counts["ads.csv", '{"a": "1"}']
        == message_counts["ads_latin.csv", "unreadable"]
        == 1
    )


def test_missing_folder_yields_no_records(landing):
    assert landing.records(landing.files()).isEmpty()


def test_records_and_rejects_are_independent_of_split_size(landing):
    rng = random.Random(11)
    bom = "\N{BYTE ORDER MARK}".encode()
    tokens = [b'"', b'"', b",", b"\n", b"\n", b"\r", b"\r\n", b"a", b"\\"]
    tokens += [b"\xe9", "é\N{REPLACEMENT CHARACTER}".encode()]
    elements = [
        b"{}",
        b'{"a": "],\\""}',
        b'{"b": [1, {"c": "\\\\"}]}',
        b' {"d": "\xff"}\n',
    ]
    files = {
        "ads_stray.csv": b"name,n\n" + b'TV 55" promo,1\n' + b'"two\nlines",2\n' * 30,
        "ads_unclosed.csv": b'name,n\n"closed\n",1\n"never,2\n' + b'"",3\n' * 30,
        "server_logs.txt": bom + b"[2024-03-01 a\n" * 30 + b"\xff\n",
    }
    for i in range(150):
        text = rng.choice([b"", bom]) + b"".join(
            rng.choices(tokens, k=rng.randint(1, 40))
        )
        array = b"[" + b",".join(rng.choices(elements, k=rng.randint(0, 5))) + b"]"
        pos = rng.randint(0, len(array))
        extra_byte = rng.choice([b"", b"", b"", *(bytes([byte]) for byte in b',"[]{}')])
        files |= {f"ads_{i}.csv": text, f"ads_{i}.txt": text}
        files[f"ads_{i}.json"] = array[:pos] + extra_byte + array[pos:]
    write_files(landing.root, files)

    unsplit_counts = row_counts(landing.records(landing.files()))
    for part_bytes in (1, 5, 16):
        assert (
            row_counts(replace(landing, part_bytes=part_bytes).records(landing.files()))
            == unsplit_counts
        )
    outcomes = Counter((record[0], record[-1]) for record in unsplit_counts)
    assert (outcomes["ads_stray.csv", None], outcomes["ads_unclosed.csv", None]) == (
        31,
        32,
    )
    assert (
        outcomes["server_logs.txt", None],
        outcomes["server_logs.txt", "unreadable"],
    ) == (30, 1)


def test_malformed_quoting_does_not_produce_oversized_splits(landing):
    write_files(
        landing.root,
        {
            "ads.csv": 'a,b\n5" x,1\n"open,2\n' + "c,3\n" * 2000,
            "ads.json": "[{}" + ",{}" * 2000,
        },
    )
    parts_df = file_parts.read_parts(landing.root, landing.files(), part_bytes=100)
    assert max(len(content) for (content,) in collect_rows(parts_df, "content")) < 120


def test_oversized_record_text_is_preserved_in_rejects(landing, monkeypatch):
    monkeypatch.setattr(file_parts, "MAX_RECORD_BYTES", 200)
    oversized_record = '"from here\n' + "é,2\n" * 200 + 'to here"\n'
    write_files(
        landing.root, {"ads.csv": f"a,b\nbefore,1\n{oversized_record}after,3\n"}
    )
    records_df = replace(landing, part_bytes=50).records(landing.files())
    assert sorted(
        collect_rows(records.filter_accepted(records_df), "position", "text")
    ) == [(1, "before,1"), (3, "after,3")]
    rejected_chunks = collect_rows(
        records_df.filter("reason = 'too_long' AND position = 2"), "text"
    )
    assert Counter("".join(text for (text,) in rejected_chunks)) == Counter(
        oversized_record
    )


def test_quality_checks_cover_whole_and_split_files(spark, folder):
    write_files(
        folder.root,
        {"transactions.csv": "date,transaction_id\n" + "2024-03-01,t\n" * 20},
    )
    assert collect_rows(ingestion.detect_header_drift(folder), "header", "n_files") == [
        ("date,transaction_id", 1)
    ]
    reconciliation_df = ingestion.reconcile_transactions(
        folder, make_raw_transactions(spark, make_transaction("t"))
    )
    assert collect_rows(reconciliation_df, "n_in_files", "status") == [(20, "short")]


def test_distributed_listing_finds_all_files_in_large_tree(landing, monkeypatch):
    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", 50)
    files = {
        f"{a}/_{b}/.{c}: 1%.csv": "x" * c
        for a in range(4)
        for b in range(4)
        for c in range(3)
    }
    write_files(landing.root, files)
    assert row_counts(landing.files(), "path", "length") == Counter(
        (path, len(text)) for path, text in files.items()
    )


def test_flat_folder_listing_uses_bounded_memory(tmp_path):
    for i in range(20_000):
        (tmp_path / f"{i}.csv").touch()
    files = listing._walk(
        listing.SharedFolder(tmp_path.as_uri()), False, 50, iter([{"location": ""}])
    )
    tracemalloc.start()
    try:
        n_files, (_, peak_bytes) = (
            sum(1 for _ in files),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert n_files == 20_000 and peak_bytes < 1 << 20


def test_listing_tolerates_undecodable_names_and_broken_symlinks(tmp_path):
    (tmp_path / "ads.csv").touch()
    (tmp_path / os.fsdecode(b"\xff.csv")).touch()
    (tmp_path / "link").symlink_to(tmp_path / "absent")
    folders = iter([{"location": ""}, {"location": "absent/"}])
    files = listing._walk(listing.SharedFolder(tmp_path.as_uri()), True, 50, folders)
    assert sorted(file["location"] for file in files) == ["ads.csv", "\ufffd.csv"]


def test_file_deleted_after_listing_is_reported_missing(folder):
    write_files(folder.root, {"ads.csv": "a\n" + "1\n" * 20})
    files_df = folder.files()
    (to_local_path(folder.root) / "ads.csv").unlink()
    assert collect_rows(folder.records(files_df), "path", "reason") == [
        ("ads.csv", "missing")
    ]
