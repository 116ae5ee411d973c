"""The training-text operators against brute force, round trips and held-out rows, odd rows included."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from shoplytics.llm import near_duplicates, repeated_text
from shoplytics.llm.decontaminate import find_contamination
from shoplytics.llm.language import language_prototypes, predict_language
from shoplytics.llm.line_dedup import dedup_lines
from shoplytics.llm.packing import best_fit, pack_documents, packing_plan
from shoplytics.llm.quality import fit_quality, score_quality
from shoplytics.llm.token_files import read_documents, token_file_round_trip, write_token_files
from shoplytics.llm.tokens import text_encoder, tokenizer_file
from shoplytics.llm.vector_search import top_k, whole_vectors
from shoplytics.llm.warc import LoserTree, archive_round_trip
from shoplytics.session import run_dir

SCHEMA = "doc_id long, text string, rank string, n string, words string, label string"   # clashing extra names
ODD = [None, "", " \n ", "one", "The  the THE.", "Ünïcode 漢字 — text", "I'm 'street 12a² x", "a\tb \x1c c", "tail \n\n"]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: odd ones, copies, near copies, a shared passage and one very long text."""
    rng = random.Random(3)
    base, passage = words(rng, 120), words(rng, 100)
    edited = [" ".join("edit" if i == k else w for i, w in enumerate(base.split())) for k in (7, 60, 61)]
    many = [f"{words(rng, 30)} {passage} {words(rng, 30)}" for _ in range(4)]
    return dict(enumerate([*ODD, base, base, *edited, *many, words(rng, 9000), *(words(rng, 40) for _ in range(10))]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(texts, name):
    encoder, library = text_encoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    for text in [*filter(None, texts.values()), "one <|endoftext|> two", "漢字<|endoftext|>", "<|startoftext|>one <|endof"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes()


def test_token_files_round_trip(spark, docs, nothing, texts):
    path = tokenizer_file("word_bpe_49k.json")
    encoder, start = text_encoder(path), 0
    rows = {r["doc_id"]: r for r in token_file_round_trip(docs, path).collect()}
    for i, text in texts.items():
        ids = encoder.encode(text) + (2).to_bytes(4, "little")
        assert tuple(rows[i]) == (i, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert token_file_round_trip(nothing, path).count() == 0
    file = write_token_files(docs.where("doc_id in (3, 4, 9)"), run_dir(spark, "test"), path).first()["file"]
    assert [d for d, _, _ in read_documents(file, [9])] == [9]


def test_packing_is_gapless_and_tight(docs, nothing, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = sorted(pack_documents(docs, path, capacity=256).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    place = Counter()
    for r in rows:
        assert r["offset"] == place[r["sequence_id"]]
        place[r["sequence_id"]] += r["length"]
    assert max(place.values()) <= 256 and {r["doc_id"] for r in rows} == set(texts)
    assert pack_documents(nothing, path).count() == 0
    counts = np.random.default_rng(1).integers(0, 400, 1025)
    counts[0] = 0
    plan = packing_plan(counts, 1024)
    assert (plan["offset"] + plan["length"]).max() <= 1024
    for counts in (counts, np.bincount(np.random.default_rng(2).integers(1, 1025, 900), minlength=1025)):   # many and few of each length
        sequences = sum(n for _, n in best_fit(counts, 1024))
        used = packing_plan(counts, 1024)
        assert used["sequence"].max() < sequences


def test_pieces_are_cut_only_from_long_documents(docs, texts):
    """Every piece against the library's own ids of its text."""
    path = tokenizer_file("byte_bpe_50k.json")
    library, pieces = Tokenizer.from_file(path), {}
    for r in pack_documents(docs, path, capacity=256).orderBy("doc_id", "piece").collect():
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["ids_crc32"]))
    for i, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 256 or 256
        edges = [0, *range(first, len(ids) + 1, 256)]
        assert pieces[i] == [(a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for a, b in zip(edges, edges[1:])]


def test_repeated_bytes_match_brute_force(docs, nothing, texts, monkeypatch):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[p:p + 400] for d in data.values() for p in range(len(d) - 399))
    for hot in (5000, 1):
        monkeypatch.setattr(repeated_text, "HOT_RUNS", hot)
        rows = {r["doc_id"]: r for r in repeated_text.remove_repeated_text(docs).collect()}
        for i, d in data.items():
            gone = {b for p in range(len(d) - 399) if seen[d[p:p + 400]] > 1 for b in range(p, p + 400)}
            assert bytes(rows[i]["kept"]) == bytes(x for b, x in enumerate(d) if b not in gone)
    assert repeated_text.remove_repeated_text(nothing).count() == 0


def test_near_duplicate_groups_match_brute_force(docs, nothing, texts):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {tuple(r) for r in rows} == {(i, len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_contamination_covers_whole_windows(spark, docs, nothing, texts):
    long = texts[9].split()
    items = spark.createDataFrame([("a", " ".join(long[20:45])), ("b", "One!"), ("c", None), ("d", "never seen here")], "item_id string, text string")
    rows = {r["doc_id"]: r for r in find_contamination(docs, items).collect()}
    assert (rows[9]["n_words"], rows[9]["n_hit"], rows[9]["items"]) == (120, 25, ["a"])
    assert (rows[3]["n_hit"], rows[3]["items"]) == (1, ["b"]) and not rows[0]["contaminated"] and len(rows) == len(texts)
    assert find_contamination(nothing, items).count() == 0
    assert find_contamination(docs, items.where("item_id = 'c'")).where("contaminated").count() == 0


def test_repeated_lines_go_and_others_stay(spark, nothing):
    line = "this is the first line of all that may be repeated here"
    rows = [(1, f"{line}\nshort one"), (2, f"unlike\n{line}"), (3, line.replace("first", "fist")), (4, None), (5, ""), (6, "short one"), (7, line.replace("first", "hundredth"))]
    got = {r["doc_id"]: r["text"] for r in dedup_lines(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string")).collect()}
    assert got == {1: f"{line}\nshort one", 2: "unlike", 4: None, 5: "", 7: rows[6][1]}
    assert dedup_lines(nothing).count() == 0
    short = spark.createDataFrame([(1, "短い行\n\nok\n短い行\n\nok")], "doc_id long, text string")
    assert dedup_lines(short).first()["text"] == "短い行\n\nok\n"


def test_blank_lines_of_any_line_end_stay(spark):
    text = "First part of it.\r\n\r\nSecond part of it.\r\n\r\n\t\r\nThird part of it all.\r"
    assert dedup_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["text"] == text


def test_lines_with_edits_in_any_place_go(spark):
    """Made-up typos: a word left out, a blank left out, letters changed in two words, and text without blanks."""
    lines = ["The old bridge of our town was built from grey stone", "他们昨天在城里的新图书馆读了一整天的书"]
    near = ["The old bridge our town was built from grey stone", "The old bridge of ourtown was built from grey stone",
            "The odd bridge of our town was built from gray stone", "他们昨天在城的新图书馆读了一整天书"]
    got = dedup_lines(spark.createDataFrame([(1, "\n".join(lines + near))], "doc_id long, text string")).first()
    assert (got["text"], got["n_removed"]) == ("\n".join(lines), len(near))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_lines_within_three_edits_of_an_earlier_one_go(spark):
    """Made-up lines: blanks and typos anywhere, text without blanks, and one template with many names."""
    rng, han = random.Random(11), "".join(map(chr, range(0x4E00, 0x4E80)))
    lines = ["ok", "ok", " ", " ", "短い行", "短い行", *(f"This letter was written for our customer {n}" for n in ("Alexander", "Roberta", "Roberto"))]
    for size in [*range(15, 40), 64, 90]:
        for letters in ("ab cdefgh", han):
            base = "".join(rng.choices(letters, k=size))
            for _ in range(6):
                text = list(base)
                for _ in range(rng.randint(1, 5)):
                    at = rng.randrange(len(text))
                    text[at:at + rng.randint(0, 1)] = rng.choices(letters, k=rng.randint(0, 1))
                lines.append("".join(text))
    lines += [f"The parcel of {''.join(rng.choices('abcdefgh', k=rng.randint(3, 9)))} has left our store" for _ in range(120)]
    stay = [x for i, x in enumerate(lines) if not x.strip() or not any(
        x == y or min(len(x), len(y)) >= 15 and abs(len(x) - len(y)) <= 3 and edits(x, y) <= 3 for y in lines[:i])]
    rows = dedup_lines(spark.createDataFrame([(1, "\n".join(lines[:150])), (2, "\n".join(lines[150:]))], "doc_id long, text string")).orderBy("doc_id").collect()
    assert "\n".join(r["text"] for r in rows).split("\n") == stay
    assert sum(r["n_removed"] for r in rows) == len(lines) - len(stay)


def test_language_and_quality_of_held_out_texts(spark, nothing):
    rng = random.Random(5)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, make("aeinst" if i % 2 else "oukrmz") + ("!!#" * 40 if i % 3 == 0 else ""), "xy"[i % 2], int(i % 3 > 0)) for i in range(120)]
    table = spark.createDataFrame([*rows, (500, None, None, None), (501, "123 --", None, None), (502, "² ½ Ⅷ", None, None)], "doc_id long, text string, lang string, quality int")
    learned, names = table.where("doc_id < 90"), ("doc_id", "lang", "lang_pred", "score")
    got = [tuple(r) for r in predict_language(table.where("doc_id >= 90"), *language_prototypes(learned)).select(*names).collect()]
    assert all(lang == pred for i, lang, pred, _ in got if i < 500) and all(pred == "und" for i, _, pred, _ in got if i >= 500)
    scored = score_quality(table.where("doc_id >= 90"), fit_quality(learned.drop("quality"), learned)).collect()
    assert all(r["quality"] == r["predicted"] for r in scored if r["quality"] is not None) and all(0 <= r["score"] <= 1 for r in scored)
    assert language_prototypes(nothing.withColumn("lang", F.lit("x")))[0] == []


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8)).astype(float)
    x[50:90] = x[50]   # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, []), (904, [1.0])]
    got = {}
    for r in top_k(whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), F.col("id") % 50 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    q = np.floor(256 * x).astype(int)
    for i in range(0, 300, 50):
        best = sorted((-int(q[i] @ q[j]), j) for j in range(300) if j != i)[:5]
        assert got[i] == {k: (j, -s) for k, (s, j) in enumerate(best, 1)}


def test_archives_round_trip_in_order(spark):
    pages = [(1, "http://b.org/x", "<p>ä</p>"), (2, "http://a.org/", "<p>ä</p>"), (3, None, None), (4, "http://a.org/", "z"), (5, "x", ""),
             ((1 << 60) + 1, "x", "same"), ((1 << 60) + 3, "x", "same")]
    rows = archive_round_trip(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, run string")).collect()
    assert [(r["url_key"], r["page_id"]) for r in rows] == sorted((r["url_key"], r["page_id"]) for r in rows)
    refers = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows}
    assert refers == {1: ("revisit", 2, 9), 2: ("response", None, 9), 3: ("revisit", 5, 0), 4: ("response", None, 1), 5: ("response", None, 0),
                      (1 << 60) + 1: ("revisit", (1 << 60) + 3, 4), (1 << 60) + 3: ("response", None, 4)}
    runs = [sorted((random.Random(k).randint(0, 9), k) for _ in range(k * 3)) for k in range(5)]
    assert list(LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)
