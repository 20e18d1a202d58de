"""Collocations, WARC bundles and rearranged texts against plain computations and exact round trips.

All texts and pages here are made up for the tests.
"""

import base64
import glob
import hashlib
import io
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from starmine.llm import collocations as C
from starmine.llm import warc
from starmine.llm.fill_in_middle import SkipList, fill_in_middle, restored, unit_widths

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def odd_texts():
    rng = random.Random(1)
    words = ["a", "été", "x y", "<S", ">", "日本", "b,", "\x1c", "Z" * 40]
    texts = [rng.choice(["", " ", "\n\t"]) + "".join(rng.choice(words) + rng.choice([" ", "\n", "  \r\n"]) for _ in range(n)) for n in range(90)]
    return [*texts, None, "", " ", "one", "has <M> in it", "tail  ", "🙂 " * 30_000, texts[5]]


def plain_rearranged(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_cuts_of_the_list_of_units(spark):
    rows = [*enumerate(odd_texts()), (None, "no id here"), (3, "again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string").repartition(4)
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    want = Counter((i, *plain_rearranged(i, text), text or "") for i, text in rows)
    assert Counter(map(tuple, got)) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_skip_list_finds_every_unit():
    widths = np.random.default_rng(2).integers(1, 9, 5000)
    units = SkipList(widths)
    assert len(units) == 5000 and len(units.lanes) > 3
    assert [units.code_points_before(k) for k in range(5001)] == np.r_[0, np.cumsum(widths)].tolist()
    assert unit_widths("é  ü ".encode()).tolist() == [1, 3, 1]


PAGES = "page_id long, url string, html string, payload string"


def page_rows():
    rng = random.Random(4)
    rows = [(i, f"http://a.example/{i}", rng.choice(["<p>same</p>", "<p>é</p>", f"<p>{i}</p>" * 500]), "x") for i in range(300)]
    rows += [(300, None, None, None), (301, "", "", None), (302, "http://a.example/\r\nWARC-Type: x", "a\r\n\r\nb\x00", None)]
    return [*rows, (303, "u", "<h>" * 1_000_000, None), rows[5], (None, "v", "<p>same</p>", None), (None, "w", "alone", None)]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(page_rows(), PAGES).repartition(3)
    got = warc.archive_pages(pages).collect()
    largest = defaultdict(lambda: -1)
    for page_id, _, html, _ in page_rows():
        largest[html or ""] = max(largest[html or ""], -1 if page_id is None else page_id)

    def want(page_id, html):
        raw, first = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        full = first in (-1, page_id)
        return page_id, len(raw), digest, "response" if full else "revisit", None if full else first, html or "" if full else None

    assert Counter((r[0], *r[2:]) for r in got) == Counter(want(r[0], r[2]) for r in page_rows())
    urls = {r.page_id: r.url for r in got if r.page_id is not None}
    assert urls[300] is None and urls[301] == "" and urls[302] == "http://a.example/%0D%0AWARC-Type: x"
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGES.rpartition(",")[0])
    kinds = {r.page_id: r.refers_to for r in warc.archive_pages(pages, min_bytes=3).collect()}
    assert kinds == {1: None, 2: None, 3: 4, 4: None}


def test_single_records_and_whole_bundles_can_be_read(spark, scratch_dir):
    pages = spark.createDataFrame(page_rows(), PAGES).repartition(2)
    index = warc.write_bundles(pages, f"{scratch_dir}/pages", date="2024-05-01T12:00:00Z").cache()
    index.count()
    assert [r.page_id for r in warc.read_records(index.filter("page_id = 303")).collect()] == [303]
    plain = b""
    for path in glob.glob(f"{scratch_dir}/pages/*.warc.zst"):
        with open(path, "rb") as file:
            plain += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain.count(b"WARC/1.1\r\n") == len(page_rows())
    assert plain.count(b"WARC-Date: 2024-05-01T12:00:00Z\r\n") == len(page_rows())


def test_damaged_payload_is_noticed():
    data = warc.record(7, "u", b"<p>text</p>", None, "2024-05-01T12:00:00Z")
    assert warc.parse_record(data)[0] == 7
    with pytest.raises(ValueError, match="damaged payload"):
        warc.parse_record(data.replace(b"text", b"tent"))
    with pytest.raises(ValueError, match="no seek table"):
        warc.BundleReader(Sized(b"nothing of the kind"))


class Sized(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]
        }
        best = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("byte_base", [C.BYTE_BASE, 1])
def test_collocations_equal_plain_counts(spark, byte_base):
    """With 1 as base, all words with the same letters share a fingerprint."""
    rng = random.Random(6)
    vocabulary = ["ab", "ba", "AB", "é", "to", "ot", "of", "the", "\x1c", "New", "York", "state"]
    rows = [
        (rng.choice(["en", "fr", None]), "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, 300))))
        for _ in range(60)
    ]
    rows += [("en", "in New York state"), ("en", None), ("fr", ""), ("de", "once only"), ("en", "new york, state " * 40), rows[0]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(3)
    got = sorted(map(tuple, C.collocations(docs, min_count=5, top=70, byte_base=byte_base).collect()))
    assert got == sorted(plain_collocations(rows, 5, 70))
    assert len(got) == 210
    assert C.collocations(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(C, "SLICE_BYTES", 10)
    text = b"one two\nthree four five six\nseven\n\neight"
    assert b"\n".join(C._pieces(text)) == text
    assert list(C._pieces(text)) == [b"one two", b"three four five six", b"seven\n", b"eight"]
