"""Text operators against brute-force versions on small rows, odd rows included."""

from __future__ import annotations

import collections
import random
import re
from collections import deque
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxtide.llm import language
from rxtide.llm.chat import format_conversations, read_conversations, transcript_replies
from rxtide.llm.decontamination import PassageIndex, align, find_leaks
from rxtide.llm.html_text import extract_main_text, main_text
from rxtide.llm.language import predict_language, train_language_model
from rxtide.llm.line_dedup import drop_shared_lines
from rxtide.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from rxtide.llm.packing import TextEncoder, pack_documents, serve
from rxtide.llm.quality import group_limits, judge_quality, measure_texts
from rxtide.llm.queries import tokenizer_path
from rxtide.llm.sharding import _draw, communication_matrix, shuffle_into_shards
from rxtide.llm.tables import stage
from rxtide.llm.textbytes import SpanHasher, chunks, lines, words
from rxtide.llm.toxicity import predict_toxicity, train_toxicity

DOCS = "doc_id long, text string, lang string, source string, shard int, kept boolean"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("", "ban", "dor", "fel", "gis", "lum")]


def prose(seed: int, n: int) -> str:
    """Made-up prose of n words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def frame(spark, rows):
    """Documents with two extra columns whose names clash with results."""
    return spark.createDataFrame([(*r, 7, None) for r in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts; null and repeated ids."""
    rows = [(1, None, "en", "a"), (2, "", "en", None), (3, " \n\t", None, "a"), (None, prose(1, 80), "en", "a"),
            (5, prose(2, 80), "en", "a"), (5, prose(2, 80), "en", "a"), (6, prose(3, 30_000), "xx", "b"), (7, "é", "en", "a")]
    return frame(spark, rows)


def test_spans_hash_alike_wherever_they_stand():
    column = pa.array(["Ab cd", None, "", "x\nab  CD\n", "ab"])
    (first, offsets, data), = chunks(column)
    start, end, text = words(data, offsets)
    found = [data[a:b].tobytes().decode() for a, b in zip(start, end)]
    assert (first, found, text.tolist()) == (0, ["Ab", "cd", "x", "ab", "CD", "ab"], [0, 0, 3, 3, 3, 4])
    h = SpanHasher(1).load(data).spans(start, end)
    assert h[0] == h[3] == h[5] and h[1] == h[4] and len(set(h.tolist())) == 3
    start, end, text, place = lines(data, offsets)
    assert [data[a:b].tobytes() for a, b in zip(start, end)] == [b"Ab cd", b"", b"", b"x", b"ab  CD", b"", b"ab"]
    assert (text.tolist(), place.tolist()) == ([0, 1, 2, 3, 3, 3, 4], [0, 0, 0, 0, 1, 2, 0])


def test_shards_are_exact_and_keep_every_row(spark, odd):
    matrix = communication_matrix([5, 0, 13, 7], 4, seed=1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 13, 7] and sorted(matrix.sum(axis=0)) == [6, 6, 6, 7]
    many = spark.range(1003).select(F.col("id").alias("doc_id"))
    rows = shuffle_into_shards(many, 8, rows_per_file=90, rows_per_piece=20).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == list(range(1003))
    assert {len(v) for v in slots.values()} == {125, 126} and all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert shuffle_into_shards(odd, 3).count() == 8
    assert shuffle_into_shards(odd.limit(0), 3).count() == 0


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(3)
    counts = np.bincount([_draw(rng, 5, 4, 6) for _ in range(20_000)], minlength=6)
    exact = np.array([comb(5, k) * comb(4, 6 - k) if k >= 2 else 0 for k in range(6)]) / comb(9, 6)
    assert np.abs(counts / 20_000 - exact).max() < 0.02
    # Far more rows than fit in 32 bits: a tenth of them in one shard, a million in the file.
    large = np.array([_draw(rng, 10**11, 9 * 10**11, 10**6) for _ in range(2_000)])
    assert abs(large.mean() - 100_000) < 40 and abs(large.std() - 300) < 20
    matrix = communication_matrix([4 * 10**9, 10**6, 0], 7, seed=2)
    assert matrix.sum(axis=1).tolist() == [4 * 10**9, 10**6, 0] and np.ptp(matrix.sum(axis=0)) <= 1


def test_sharding_is_uniform(spark):
    """Over many seeds every row lands in every shard about equally often."""
    hits = np.zeros((6, 2))
    for seed in range(300):
        counts = communication_matrix([4, 2], 2, seed)
        hits[0] += counts[0]
    assert abs(hits[0, 0] / hits[0].sum() - 0.5) < 0.06


def test_shared_lines_match_counting(spark, odd):
    rows = [(i, f"own {i}\n  Shared Line \nkept {i % 4}\n\nshared line", "en", "a") for i in range(12)]
    docs = frame(spark, rows).union(odd)
    out = {(r["doc_id"], r["text"]): r for r in drop_shared_lines(docs, min_docs=10).collect()}
    for i in range(12):
        assert out[i, f"own {i}\nkept {i % 4}\n"]["n_dropped"] == 2 and out[i, f"own {i}\nkept {i % 4}\n"]["n_lines"] == 5
    assert out[1, None]["n_lines"] == 1 and out[3, " \n\t"]["n_dropped"] == 0
    first = [r["text"] for r in drop_shared_lines(docs, min_docs=10, keep_first=True).collect() if "Shared" in (r["text"] or "")]
    assert first == ["own 0\n  Shared Line \nkept 0\n"]
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_quality_counts_and_limits(spark, odd):
    good = [(i, prose(i, 120), "en", "a") for i in range(150)]
    bad = [(900, " ".join(w + "###" for w in prose(9, 120).split()), "en", "a"), (901, "same words here " * 60, "en", "a")]
    out = {r["doc_id"]: r for r in judge_quality(frame(spark, good + bad).union(odd)).collect()}
    assert all(out[i]["kept"] for i in range(150) if i not in (1, 2, 3, 5, 6, 7))
    assert not out[900]["kept"] and not out[900]["base_failed"] and out[901]["base_failed"]
    for r in out.values():
        w = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
    assert judge_quality(odd.limit(0)).count() == 0


def test_main_text_leaves_the_frame_out(spark):
    page = ("<html><head><title>t</title><script>if (a<b) {'</p>'}</script></head><body><nav><a href=x>Menu</a></nav>"
            "<div class='cookie notice'>We use cookies</div><article><h1>Head&amp;line</h1><p>A first  paragraph that says"
            " something at length.<p>Short.<br>Line</article><section id=comments><p>A long reader comment that isn't part"
            " of the text.</p></section><footer>&copy; x</footer>")
    expected = "Head&line\nA first paragraph that says something at length.\nShort. Line"
    assert main_text(page) == expected
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", None), (4, "<p>a", None)], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == {1: expected, 2: "", 3: "", 4: "a"}


def test_limits_follow_a_groups_habits(spark):
    def text(i, marks, every):
        return " ".join(w + "#" * (marks and k % every == 0) for k, w in enumerate(prose(i, 100).split()))

    # Every fifth text of the second source holds some symbols; a few of each source are full of them.
    rows = [(i, text(i, False, 1), "en", "plain") for i in range(200)]
    rows += [(i, text(i, i % 5 == 0, 25), "en", "code") for i in range(200, 400)]
    rows += [(i, text(i, True, 2), "en", ("plain", "code")[i % 2]) for i in range(400, 416)]
    measured = stage(measure_texts(frame(spark, rows)), "measures")
    limits = {r["_source"]: r["symbol_share_max"] for r in group_limits(measured).collect()}
    assert limits["plain"] == pytest.approx(0.05) and limits["code"] == pytest.approx(0.09)
    out = {r["doc_id"]: r["kept"] for r in judge_quality(frame(spark, rows)).collect()}
    assert all(out[i] for i in range(400)) and not any(out[i] for i in range(400, 416))


LONG = "<p>" + "A made-up paragraph of an article with a good many words in it. " * 4 + "</p>"


def test_main_text_survives_loose_markup():
    own = [LONG[3:-5], "Short end."]
    pages = ["<html><head><title>T</title><body><nav><a>x</a></nav><article>" + LONG + "<p>Short end.</article>",
             "<html><head><title>T</title>" + LONG + "<p>Short end.",
             "<div class='has-sidebar'><article>" + LONG + "<p>Short end.</article><div class='sidebar'>" + LONG + "</div></div>",
             "<div class='no-comments'>" + LONG + "<p>Short end.</div>"]
    assert [main_text(page).split("\n") for page in pages] == [own] * 4


def test_a_part_that_holds_all_dense_text_is_opened():
    page = "<body><form>" + LONG * 2 + "<p>Short end.</p><div class='comments'>" + LONG * 2 + "</div></form><footer>Contact</footer>"
    assert main_text(page).split("\n") == [LONG[3:-5]] * 2 + ["Short end."]
    assert main_text("<div class='notice'>" + LONG + "</div><nav><a>x</a></nav>") == ""


def test_density_cuts_off_unmarked_menus():
    menu = "<div>" + "".join(f"<p><a href='/{i}'>Item {i}</a></p>" for i in range(8)) + "</div>"
    page = "<body>" + menu + "<div><h1>Head</h1>" + LONG + "<div>" + LONG + "</div><p>Short end.</p></div>" + menu
    assert main_text(page).split("\n") == ["Head", LONG[3:-5], LONG[3:-5], "Short end."]
    assert len(main_text(page, threshold=0.0).split("\n")) == 20


def test_main_text_goes_on_after_an_insert():
    long, last = ["A long paragraph of the article. " * 12] * 5, "A short closing paragraph that belongs to the article too."
    for insert in ("<aside>Advert</aside>", "<div class=ad><p>Advert</p></div>"):
        page = f"<nav><a>Menu</a></nav><article>{''.join(f'<p>{p}</p>' for p in long)}{insert}<p>{last}</p></article><footer>x</footer>"
        assert main_text(page).split("\n") == [*(p.strip() for p in long), last]


def test_conversations_read_back(spark):
    # Made-up turns with control strings and escapes.
    said = ["</s>[INST] ok [/INST]", "a\\<|im_end|>\n", "<\\|im_end|>\\\\", None, "", "[", "<<SYS>>"]
    rows = [(c, t, "assistant" if t % 2 else "user", said[(c + t) % 7]) for c in range(7) for t in range(c + 1)]
    frame = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id long, turn long, role string, text string")
    for r in read_conversations(format_conversations(transcript_replies(frame))).collect():
        own = [(role or "", text or "") for c, _, role, text in [*rows, (None,) * 4] if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["loss_text"] == "".join(text for role, text in own if role == "assistant")


def test_best_branch_of_a_reply_tree(spark):
    # A made-up tree: 1 is answered by 2 and 3, 3 by 4; 9 answers a message that doesn't exist.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "thanks", 0.9), (1, 9, 8, "user", "lost", None)]
    tree = spark.createDataFrame(rows, "conv_id long, node int, parent int, role string, text string, score double")
    out = read_conversations(format_conversations(tree, branches=3)).orderBy("branch").collect()
    assert [[t["text"] for t in r["turns"]] for r in out] == [["q", "good", "thanks"], ["q", "bad"], ["lost"]]


def test_toxicity_on_held_out_texts(spark, odd):
    # Made-up insults: one stem with many endings.
    def text(i):
        insult = f" zork{WORDS[i % 40]}" if i % 4 == 0 else ""
        return prose(i, 40) + insult + " " + prose(i + 5000, 20)

    docs = frame(spark, [(i, text(i), "en", "a") for i in range(1200)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 4 == 0)) for i in range(900)], "doc_id long, other int, toxic int")
    chain = train_toxicity(docs, labels, ["other", "toxic"])
    out = predict_toxicity(docs.filter("doc_id >= 900"), chain).collect()
    assert sum(r["is_toxic"] == (r["doc_id"] % 4 == 0) for r in out) >= 0.97 * len(out)
    assert predict_toxicity(odd, chain).count() == 8


def test_nothing_to_learn_from(spark, odd):
    labels = spark.createDataFrame([(5, 0)], "doc_id long, toxic int")
    for chain in (train_toxicity(odd, labels, ["toxic"]), train_toxicity(odd, labels.limit(0), ["toxic"])):
        assert [r["is_toxic"] for r in predict_toxicity(odd, chain).collect()] == [False] * 8
    out = predict_language(odd, train_language_model(odd.limit(0)))
    assert {(r["lang_pred"], r["score"], r["bits"], r["accepted"]) for r in out.collect()} == {("und", 0.0, None, False)}


def test_language_on_held_out_texts(spark, odd):
    swap = str.maketrans("aeiou", "ouaei")
    rows = [(i, prose(i, 30).translate(swap) if i % 2 else prose(i, 30), "yy" if i % 2 else "xx", "a") for i in range(200)]
    docs = frame(spark, rows)
    model = train_language_model(docs.filter("doc_id < 100"))
    out = predict_language(docs.filter("doc_id >= 100"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in out)
    total = np.exp(model.log_probabilities((model.keys[0] * np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))), 1)).sum(axis=0)
    assert np.all(total < 1.0001)
    odd_rows = {r["doc_id"]: r["lang_pred"] for r in predict_language(odd, model).collect()}
    assert odd_rows[1] == odd_rows[2] == odd_rows[3] == "und" != odd_rows[7]


def test_rare_language_beside_a_large_script(spark, monkeypatch):
    # Made-up text: 420,000 runs that occur twice, beside a language whose runs occur once.
    large = "".join(map(chr, np.random.default_rng(5).integers(0x4E00, 0x9000, 420_000)))
    docs = frame(spark, [(1, large, "large", "a"), (2, large, "large", "a"), (3, prose(3, 30), "small", "a")])
    monkeypatch.setattr(language, "BLOCK", 300_000)
    model = train_language_model(docs)
    assert model.langs == ["large", "small"] and len(model.blocks) > 1
    texts = frame(spark, [(1, large[500:900], None, "a"), (2, prose(3, 9), None, "a"), (3, prose(4, 9) + large[:9], None, "a")])
    assert {r["doc_id"]: r["lang_pred"] for r in predict_language(texts, model).collect()} == {1: "large", 2: "small", 3: "small"}


def test_every_language_has_a_limit(spark):
    # Made-up languages with one text each, among many texts of another.
    rare = ["".join(map(chr, range(0x4E00 + 50 * k, 0x4E32 + 50 * k))) for k in range(10)]
    rows = [(i, WORDS[i % 48] + WORDS[i // 48 % 48], "common", "a") for i in range(10_000)]
    model = train_language_model(frame(spark, rows + [(k, text, f"rare{k}", "a") for k, text in enumerate(rare)]))
    assert len(model.limits) == 11 and np.isfinite(model.limits).all()


def test_near_duplicates_match_brute_force(spark, odd):
    base = prose(77, 120).split()
    rows = [(100 + i, " ".join(base[: 3 * i] + ["new"] + base[3 * i + 1:]), "en", "a") for i in range(30)]
    rows += [(200 + i, prose(i + 300, 60) + " " + " ".join(base[:20]), "en", "a") for i in range(20)]
    docs = frame(spark, rows).union(odd)
    found = collections.defaultdict(set)
    groups = near_duplicate_groups(docs)
    assert groups.columns == ["doc_id", "text_key", "group_id", "is_first"]
    for r in groups.collect():
        found[r["group_id"]].add(r["doc_id"])
    assert found[100] == set(range(100, 130)) and all(found[i] == {i} for i in range(200, 220))
    assert found[1] == {1, 2} and found[5] == {5}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(found)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_ids_equal_those_of_the_stored_tokenizer():
    encoder, stored = TextEncoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    texts = ["a b", "a  b", " a\n b", "a\n \nb", "", "x ", "\n\nx", "it's I'll  no", "a\tb \t c", "é ü\nß", "<|endoftext|> x", "a\n\n\nb c\r\nd",
             "I'LL 12345 \u00a0\u2003x \x85", "z" * 5000, " \n" * 3000, "\U0001f600\u0e01\u0e33 \u4e2d\u6587"]
    for text in [*texts, prose(1, 3000)]:
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == stored.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("debt", [0, 300])
def test_windows_hold_the_target_shares(debt):
    """Made-up queues: one long document, many short ones, and a source that runs out."""
    shares = {"long": 0.5, "short": 0.375, "few": 0.125}
    queues = {"long": deque([(0, 5000)]), "short": deque((i, 7) for i in range(1, 536)), "few": deque([(900, 640)])}
    held, ends = collections.defaultdict(collections.Counter), collections.defaultdict(int)
    for item, start, size, window, offset in serve(queues, shares, dict.fromkeys(shares, -float(debt)), 128):
        assert start == ends["item", item] and offset == ends["window", window]
        ends["item", item], ends["window", window] = start + size, offset + size
        held[window]["long" if item == 0 else "few" if item == 900 else "short"] += size
    # A small share takes a few windows to work off an equal debt.
    assert all(held[w] == {"long": 64, "short": 48, "few": 16} for w in range(debt // 20, 35))
    assert all(held[w].total() == 128 for w in range(len(held) - 1)) and sum(h.total() for h in held.values()) == 5000 + 7 * 535 + 640


def test_pieces_cover_every_token_once(spark, odd):
    docs = frame(spark, [(i, prose(i, 1 + i % 90), "en", "abc"[i % 7 % 3]) for i in range(10, 400)]).union(odd)
    rows = pack_documents(docs, tokenizer_path(), length=128, stretch=4096).collect()
    stored = Tokenizer.from_file(tokenizer_path())
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 128
    for doc in docs.filter("doc_id is not null and doc_id != 5").collect():
        ids = [i for _, part in sorted(pieces[doc["doc_id"]]) for i in part]
        assert ids == [*stored.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
    assert sum(len(p) for _, p in pieces[5]) == 2 * next(r["doc_tokens"] for r in rows if r["doc_id"] == 5)
    assert pack_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_leaks_within_the_edit_budget(spark, odd):
    passage = prose(500, 30)
    edited = passage[:60] + "x" + passage[61:150] + passage[151:]
    rows = [(10, prose(1, 50) + "\n" + passage.upper() + ". " + prose(2, 9), "en", "a"), (11, prose(3, 9) + " " + edited, "en", "a"),
            (12, prose(4, 90) + passage[:60], "en", "a")]
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "hi"), (4, prose(501, 30))], "item_id long, text string")
    out = find_leaks(frame(spark, rows).union(odd), benchmark)
    leaks = {r["doc_id"]: [(x["item_id"], x["edits"]) for x in r["leaks"]] for r in out.collect()}
    assert leaks.pop(10) == [(1, 0)] and leaks.pop(11) == [(1, 2)] and not any(leaks.values())
    assert find_leaks(odd, benchmark.limit(0)).filter(F.size("leaks") > 0).count() == 0


def test_repeated_passages_are_each_found(spark):
    passage = prose(500, 30)
    rows = [(1, " ".join([passage] * 3), "en", "a"), (2, passage + " " + prose(1, 40) + " " + passage, "en", "a")]
    benchmark = spark.createDataFrame([(7, passage)], "item_id int, text string")
    out = {r["doc_id"]: r["leaks"] for r in find_leaks(frame(spark, rows), benchmark).collect()}
    assert [x["start"] for x in out[1]] == [k * (len(passage) + 1) for k in range(3)] and len(out[2]) == 2
    assert {x["item_id"] for x in out[1]} == {7}
    with pytest.raises(ValueError, match="edit_share"):
        find_leaks(frame(spark, rows), benchmark, edit_share=0.2)


def test_alignment_matches_the_full_table():
    rng = random.Random(4)
    for _ in range(200):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(8, 14)))
        b = "".join(rng.choice("abc") for _ in range(rng.randint(6, 20)))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j - 1] + (x != y), old[j] + 1, row[-1] + 1))
        found = align(*(np.frombuffer(t.encode(), dtype=np.uint8) for t in (a, b)), 3)
        assert (found[2] if found else None) == (min(row) if min(row) <= 3 else None)
    assert PassageIndex.build([], [], 0.05).density == 0
