"""Corpus operators against plain versions of the same rules, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clustra.llm import (
    language_id, line_templates, main_text, mixing, near_copies, packing, quality, token_counts, tokens, url_rules, vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, target string"
# Null, empty and blank texts, a repeated row, a repeated id, a row without an id, a very long text.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "Two words", "a b c", "a b c", "tab\there\x0bthere", "<|endoftext|> inside", "é漢字 😀 ﬁ",
    "The same line of text is here\nbut not this one line", "The same line of text is here\nand this is another line",
    "word " * 9000, "x" * 20_000,
]


def odd_docs(spark):
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", None][i % 3], 0, 1, "t") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (3, "another text", "en", "a", 0, 1, "t"), (None, "a b c", None, None, 0, 1, "t")], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randint(1, 5) for _ in range(rng.randint(0, 60))), None, rng.choice("abcd"), 0, 1, "t") for i in range(900)]
    sized = mixing.document_sizes(spark.createDataFrame(rows, DOCS))
    plan = mixing.plan_mix(sized.select("source", "_mix.*"))
    mixed = mixing.apply_mix(sized, plan).select("doc_id", "text", "source", "_mix.*").toPandas()
    assert (mixed["size"] == [len(words(t)) for t in mixed["text"]]).all() and (mixed["taken"] <= 2 * mixed["size"]).all()
    by = mixed.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
    level, weights = None, np.array([5, 2, 1, 5])
    for level in sorted(2 * by["size"] / weights):  # where the shares add up, between two sources' limits
        if np.minimum(level * weights, 2 * by["size"]).sum() >= 1.5 * by["size"].sum():
            break
    assert (by["target"] <= np.minimum(level * weights, 2 * by["size"]) + 1e-6).all()
    assert (abs(by["taken"] / by["target"] - 1) < 0.01).all()


def test_mix_keeps_odd_rows(spark):
    docs = odd_docs(spark)
    sized = mixing.document_sizes(docs)
    mixed = mixing.apply_mix(sized, mixing.plan_mix(sized.select("source", "_mix.*")))
    assert mixed.count() == docs.count() and {"size", "target"} <= set(mixed.columns)
    assert mixed.filter("_mix.size is null or _mix.copies is null or _mix.copies > 2").isEmpty()
    empty = sized.limit(0)
    assert mixing.apply_mix(empty, mixing.plan_mix(empty.select("source", "_mix.*"))).isEmpty()


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(4)
    base = [f"w{rng.randint(0, 300)}" for _ in range(400)]
    texts = ODD_TEXTS + [" ".join(base[:k] + ["new"] * (k % 2) + base[k + k % 2 :]) for k in range(0, 400, 9)] + [" ".join(base)] * 3
    docs = spark.createDataFrame([(i, t, None, None, 0, 1, "t") for i, t in enumerate(texts)], DOCS)
    got = {r[0]: r for r in near_copies.near_copy_groups(docs).collect()}

    def plain(text):
        w = [x.translate(str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})) for x in words(text)]
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    codes = [plain(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    label, before = list(range(len(texts))), None
    while label != before:
        before = label
        label = [min(l for l, o in zip(before, codes) if (c ^ o).bit_count() <= 2) for c in codes]
    assert [got[i]["component_id"] for i in range(len(texts))] == label


def test_crowded_fingerprint_groups_are_divided(spark):
    rng = np.random.default_rng(5)
    codes = np.unique(rng.integers(0, 1 << 12, 400)) ^ np.int64(-(1 << 60))
    rows = spark.createDataFrame([(int(c),) for c in codes], "code long")
    links = near_copies.fingerprint_links(rows, group_limit=20).collect()
    apart = np.bitwise_count(codes[:, None] ^ codes[None, :])
    assert all(r["a"] != r["b"] for r in links)
    place, label = {int(c): i for i, c in enumerate(codes)}, np.arange(len(codes))
    want = np.arange(len(codes))
    for _ in codes:
        for r in links:
            a, b = place[r["a"]], place[r["b"]]
            label[a] = label[b] = min(label[a], label[b])
        new = np.array([want[row <= 2].min() for row in apart])
        if (new == want).all():
            break
        want = new
    assert (label == want).all()


def test_one_of_each_group_stays(spark):
    kept = near_copies.one_of_each_group(odd_docs(spark)).collect()
    # Rows 0 to 2 have no words; 5, 6 and the row without an id share a text; 3 is one document.
    ids = sorted(r["doc_id"] for r in kept)
    assert ids == sorted(set(ids)) and 0 in ids and 5 in ids and not {1, 2, 6, None} & set(ids)
    assert near_copies.one_of_each_group(odd_docs(spark).limit(0)).isEmpty()


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(size=(300, 6)), np.repeat(rng.normal(size=(1, 6)), 40, axis=0)]).astype(np.float32)
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = vector_search.top_inner_products(table, "vec_id % 20 = 0", k=5, shard_rows=100, block_rows=6, sample_rows=30)
    grid = np.floor(64 * x.astype(float)).astype(int)
    want = []
    for q in range(0, 340, 20):
        order = sorted((-int(grid[q] @ grid[i]), i) for i in range(340) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == want
    few = vector_search.top_inner_products(table.filter("vec_id < 3"), "vec_id = 0", k=5).collect()
    assert len(few) == 2


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home<li>News</ul></nav>
<div class="top-banner">Buy now</div>%s<div id="comments"><p>first!</p></div><form>Mail<input></form><script>var a="</p>";</script>
<footer>&copy; site</footer></body></html>"""


def test_main_text_of_pages(spark):
    article = "<article><h1>A &amp; B</h1><p><b>Bold<br>line<p>Next\n  block &lt;3</p><ul><li>x<li>y</ul></article>"
    rows = [(0, "http://a.b/1", PAGE % article), (1, None, None), (2, "http://a.b/2", ""), (3, "x", "plain < text"), (3, "x", "plain < text")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in got}
    assert len(got) == 5 and texts == {0: "A & B\n\nBold line\n\nNext block <3\n\nx\n\ny", 1: "", 2: "", 3: "plain < text"}


def test_no_pages_give_no_texts(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_names_do_not_remove_the_article(spark):
    story = "The story of the page, long enough to be most of it."
    pages = [
        f'<div class="content has-sidebar"><div class="sidebar">Links</div><article>{story}</article></div>',
        f'<article class="post comment-open">{story}<div class="share">Share</div></article>',
        f'<div id="widget-page"><p>{story}</p><p class="promo">Buy</p></div>',
        f'<main>{story}</main><div class="comments"><p>{story} {story} Not so.</p></div>',
    ]
    rows = [(i, f"http://{i}.example.com/", f"<body>{page}</body>") for i, page in enumerate(pages)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in got} == {story}


def test_unnamed_site_parts_are_found(spark):
    body = "<div class='x1'><div>Call us</div><p>today</p></div><div class='x2'><p>Story %d</p>%s</div>"
    rows = [(i, f"http://a.b/{i}", body % (i, "<p>more</p>" * (i % 4))) for i in range(12)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r["text"].startswith(f"Story {r['page_id']}") for r in got)


def test_site_parts_on_few_pages_of_a_large_host_go(spark):
    notice = '<div class="x"><div><p>Closed on Monday</p></div></div>'
    rows = [(i, "http://a.example.com/", f"<body>{notice * (i < 8)}<p>Story {i}</p></body>") for i in range(1000)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 1000 and all(r["text"] == f"Story {r['page_id']}" for r in got)


def test_site_parts_in_content_and_far_down_go(spark):
    part = "<div class='x'><p>Read our other stories</p></div>"
    pages = lambda i: (f"<main>{part}<p>Story {i}</p></main>", f"{'<div>' * 20}{part}<p>Story {i}</p>{'</div>' * 20}")
    rows = [(i, f"http://{k}.example.com/", f"<body>{page}</body>") for i in range(20) for k, page in enumerate(pages(i))]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 40 and all(r["text"] == f"Story {r['page_id']}" for r in got)


def test_unnamed_parts_that_read_differently_on_each_page_go(spark):
    """Made-up pages: no tag or name tells their adverts, story lists and imprints, and no wording comes twice."""
    rng = random.Random(4)

    def say(n: int, letters: str) -> str:
        return " ".join("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n))

    rows, stories = [], {}
    for i in range(40):
        paragraphs = [say(rng.randint(15, 40), "abcdefgh") for _ in range(rng.randint(2, 6))]
        lead = " ".join(paragraphs[0].split()[:8])  # beside the story, but about it
        links = "".join(f"<li><a href='/{k}'>{say(3, 'ijklmnop')}</a></li>" for k in range(rng.randint(3, 9)))
        stories[i] = "\n\n".join([f"Title {i}", lead, *paragraphs])
        body = "".join(f"<p>{text}</p>" for text in paragraphs)
        rows.append((i, "http://a.example.com/", f"<body><div class='q1'><ul>{links}</ul></div><div class='q2'>{say(9, 'ijklmnop')}</div>"
                     f"<h1>Title {i}</h1><div class='q3'>{lead}</div><div class='q4'>{body}</div><div class='q5'><p>{say(7, 'qrstuvw')}</p></div></body>"))
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == stories


def test_packing_is_an_exact_round_trip(spark):
    docs = odd_docs(spark)
    rows = packing.pack_documents(docs, capacity=512, shard_pieces=10).collect()
    tokenizer = tokens.load_tokenizer(tokens.tokenizer_path("word_bpe_49k.json"))
    want = Counter()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 512)):
            part = ids[at : at + 512]
            want[r["doc_id"], piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 512
    assert packing.pack_documents(docs.limit(0)).isEmpty()


def test_word_ids_equal_the_tokenizer():
    rng = random.Random(8)
    path = tokens.tokenizer_path("word_bpe_49k.json")
    special = tokens.special_strings(path)
    parts = [*special, *map(str.upper, special), *" \n\t'.,!0٣", "'S", "Word", "İ", "ß", "Å", "K", "Ⱥ", "Σ", "Ω", "α", "\u0345", "\u0301", "\u0307", "漢", "Жж", "한", "ก", "😀", "\xa0"]
    words, tokenizer = tokens.word_ids(path), tokens.load_tokenizer(path)
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 8)))
        assert words.of_text(text) == tokens.as_bytes(tokenizer.encode(text, add_special_tokens=False).ids), ascii(text)


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(3)
    lengths = [rng.randint(1, 50) for _ in range(500)]
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - length)
        else:
            room.append(50 - length)
    sequence, _ = packing.best_fit(lengths, 50)
    load = Counter()
    for s, length in zip(sequence, lengths):
        load[s] += length
    assert sorted(50 - x for x in load.values()) == sorted(room)


def test_recurring_lines_stay_once(spark):
    long_line = " ".join(f"t{i}x" for i in range(40))
    texts = [
        f"Own words of the first document\n{long_line}\nshort one",
        f"Own words of a second document\n{long_line.replace('t20x', 'edited')}\nshort one",
        "Page 12 of 99 in this report\nA line that no other has\nA line that no other has",
        "Page 7 of 1234 in this report", None, "",
    ]
    docs = spark.createDataFrame([(i, t, None, None, 0, 1, "t") for i, t in enumerate(texts)] + [(5, "", None, None, 0, 1, "t")], DOCS)
    got = line_templates.drop_recurring_lines(docs)
    text = {r["doc_id"]: r["text"] for r in got.collect()}
    assert got.count() == 7 and text[0] == texts[0] and text[2] == texts[2] and text[4] is None and text[5] == ""
    assert text[1] == "Own words of a second document\nshort one" and text[3] == ""


def plain_removal(texts):
    """What is left of each text without the sentences that an earlier one has; ids are the positions. None is short."""
    seen, left = {}, []
    for i, text in enumerate(texts):
        lines = []
        for line in text.split("\n"):
            kept = [s for s in re.split(r"(?<=[a-z]{2}\. )", line) if seen.setdefault(re.sub("[0-9]+", "0", s.strip()), i) == i]
            if kept or not line:
                gone_at_end = not line.endswith(kept[-1]) if kept else False
                lines.append("".join(kept).rstrip(" ") if gone_at_end else "".join(kept))
        left.append("\n".join(lines))
    return left


def test_removal_matches_a_search_of_every_sentence(spark):
    rng = random.Random(12)
    pool = [" ".join("".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(rng.randint(6, 12))) + f" {i} has it." for i in range(60)]
    pool = [s.replace(f" {i} ", " of " + "hijklmnop"[i % 9] * (2 + i // 9) + " ") for i, s in enumerate(pool)]
    texts = ["\n".join(" ".join(rng.sample(pool, rng.randint(1, 3))) for _ in range(rng.randint(1, 4))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()}
    assert [got[i] for i in range(40)] == plain_removal(texts)


def test_own_answers_between_shared_sentences_stay(spark):
    asked, after = "Have you ever seen the old mill by the river?", "That is what they said when we asked them."
    texts = [f"{asked} {answer} {after}" for answer in ("Yes, I do.", "No, never.", "Yes, I do.")]
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, hash int, marked string, lines string")
    got = line_templates.drop_recurring_lines(docs)
    assert got.columns == ["doc_id", "text", "hash", "marked", "lines"]
    rows = {r["doc_id"]: r for r in got.collect()}
    assert [rows[i]["text"] for i in range(3)] == [texts[0], "No, never.", ""]
    assert all((r["hash"], r["marked"]) == (1, "x") for r in rows.values())
    assert line_templates.drop_recurring_lines(docs.limit(0)).isEmpty()


def test_shared_passages_inside_lines_stay_once(spark):
    passage = "The old mill stands by the river. Yes, it does. Nobody has ground any corn there for years."
    texts = [
        f"This line opens the first text. {passage} And so it ends with words.",
        f"Here is another opening of a text. {passage} It closes in its own way, too.\n\nLast line of the second text",
        f"A third text has it at the end. {passage}\n{passage}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert [got[i]["text"] for i in range(3)] == [
        texts[0],
        "Here is another opening of a text. It closes in its own way, too.\n\nLast line of the second text",
        "A third text has it at the end.",
    ]
    assert [(got[i]["lines"]["n_lines"], got[i]["lines"]["n_dropped"]) for i in range(3)] == [(1, 0), (3, 1), (2, 2)]


def test_short_lines_and_unspaced_scripts_recur(spark):
    chinese = "这条河边的老磨坊已经很多年没有人来磨过粮食了"
    texts = [f"{name} tells a story of their own here\nAll rights reserved.\n}}\nI see. {name} went away again on foot" for name in "ABCDEF"]
    texts = [t + f"\n{chinese}" * (i < 2) + "\nOnly in three" * (i < 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got[0] == texts[0]
    for i in range(1, 6):
        assert got[i] == texts[i].replace("\nAll rights reserved.", "").replace(f"\n{chinese}", "")


def test_token_counts_equal_the_tokenizer(spark):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\xa0", "a", "'s", "12", "é", "\u0301", "<|endoftext|>", "漢字", "!!", "😀"]
    texts = ODD_TEXTS + ["".join(rng.choice(parts) for _ in range(30)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = tokens.load_tokenizer(tokens.tokenizer_path("byte_bpe_50k.json"))
    for r in token_counts.with_token_counts(docs).collect():
        text = texts[r["doc_id"]] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 512)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(6)
    vocabulary = ["house", "water", "people", "under", "story", "morning", "the", "of", "and", "little", "through", "garden"]
    clean = [" ".join(rng.choice(vocabulary) + str("," * (rng.random() < 0.1)) for _ in range(120)) for _ in range(150)]
    noisy = [" ".join("&%" + w[:2] + "$#" for w in t.split()) for t in clean[:5]]
    texts = ODD_TEXTS + noisy + clean
    docs = spark.createDataFrame([(i, t, "en", None, 0, 1, "t") for i, t in enumerate(texts)], DOCS)
    measured = quality.measure_quality(docs).cache()
    for r in quality.judge_quality(measured).collect():
        text, q = r["text"] or "", r["quality"]
        w, lines = words(text), [x for x in text.split("\n") if words(x)]
        runs = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for k in range(3)}
        plain = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(q)[:5] == plain
        assert q["base_failed"] == (len(w) < 50 or 100 * len(again) > 50 * len(w))
        if r["doc_id"] >= len(ODD_TEXTS):
            assert q["kept"] == (r["doc_id"] >= len(ODD_TEXTS) + len(noisy)) or q["base_failed"]


def test_rare_languages_have_bands_of_their_own(spark):
    # Made up for the test: ordinary words in random order.
    ordinary = {
        "en": "this morning the weather was very good so we all went for a walk along river where children were flying kites and old people sat in shade of trees talking about their work",
        "hi": "आज सुबह मौसम बहुत अच्छा था इसलिए हम सब नदी के किनारे घूमने गए वहाँ बच्चे पतंग उड़ा रहे थे और बूढ़े लोग पेड़ों की छाया में बैठकर बातें कर",
        "ko": "오늘 아침에는 날씨가 아주 좋아서 우리는 강가로 산책을 나갔다 아이들은 연을 날리고 있었고 노인들은 나무 그늘에 앉아 이야기를 나누고 있었다 할아버지는 시골에서 작은 가게를 운영하신다",
        "ka": "დღეს დილით ძალიან კარგი ამინდი იყო და ჩვენ მდინარის პირას სასეირნოდ წავედით ბავშვები ფრანს უშვებდნენ მოხუცები კი ხეების ჩრდილში ისხდნენ",
    }
    rng, rows = random.Random(5), []
    for lang, n in {"en": 150, "hi": 3, "ko": 4, "ka": 5}.items():
        words_of_it = ordinary[lang].split()
        for _ in range(n):
            rows.append((len(rows), " ".join(rng.choices(words_of_it, k=65)), None if lang == "ka" else lang))
    rows.append((len(rows), " ".join(f"#{rng.random()}$|" for _ in range(65)), "en"))
    measured = quality.measure_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).cache()
    got = {r["doc_id"]: r["quality"] for r in quality.judge_quality(measured).collect()}
    assert [i for i, q in got.items() if not q["kept"]] == [len(rows) - 1]
    assert got[len(rows) - 2]["kind"] == "georgian"


def test_url_rules_and_globs(spark):
    rules = [url_rules.SiteRule("net", "/", "block"), url_rules.SiteRule("a.net", "/en/", "allow")]
    urls = {
        "http://A.net/en/1?x#y": ("a.net", "/en/1", "a.net/en/", "allow"), "https://w.a.net/de": ("w.a.net", "/de", "net/", "block"),
        "http://ba.net/en/": ("ba.net", "/en/", "net/", "block"), "http://x.org/b.net/": ("x.org", "/b.net/", None, "allow"),
        "http://my-casino.org/": ("my-casino.org", "/", None, "block"), "http://a.net": ("a.net", "", None, "allow"),
        "no url": ("", "", None, "allow"), "": ("", "", None, "allow"), "x://h?a/b": ("h", "", None, "allow"),
    }
    rows = [*urls, None]
    got = url_rules.judge_urls(spark.createDataFrame([(u, "old") for u in rows], "url string, rule string"), rules).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == urls | {None: ("", "", None, "allow")}

    words = {
        "http://a.org/spills/Specialist": "allow", "http://a.org/x/PILLS.html": "block", "http://abetting.org": "allow",
        "http://adult-education.org/": "allow", "http://adult-education.org/casino": "block", "http://adult-films.org/": "block",
        "http://bestcasinos.org": "block", "http://a.org/essex/poke": "allow", "http://a.org/young_adults/": "allow",
        "http://a.org/alphabets/milford": "allow", "http://free-bets.org/": "block",
    }
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in words], "url string"), rules).collect()
    assert {r["url"]: r["verdict"] for r in got} == words
    assert url_rules.judge_urls(spark.createDataFrame([], "url string"), rules).collect() == []

    rng = random.Random(8)
    globs = ["*ab*", "a?c", "*", "", "abc", "*c", "?*b" + "x" * 70 + "*", "*a*b*c*"]
    texts = ["".join(rng.choice("abcx") for _ in range(rng.randint(0, 9))) for _ in range(500)] + ["cb" + "x" * 71]
    found = url_rules.GlobAutomaton(globs).matches(texts)
    for p, glob in enumerate(globs):
        pattern = re.compile("".join(".*" if c == "*" else "." if c == "?" else c for c in glob))
        assert found[:, p].tolist() == [bool(pattern.fullmatch(t)) for t in texts]


def test_languages_held_out(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 3 == 1
    model = language_id.fit_languages(docs, ~held_out, rows_per_language=80)
    got = language_id.with_language(docs.filter(held_out), model)
    right, n, low, high = got.agg(
        F.avg((F.col("lang") == F.col("language.lang")).cast("int")), F.count("*"), F.min("language.score"), F.max("language.score")
    ).first()
    assert n > 300 and right > 0.97 and 0 <= low and high <= 1
    odd = language_id.with_language(odd_docs(spark), model).collect()
    assert all((r["language"]["lang"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) for r in odd)
    assert language_id.fit_languages(docs.limit(0), F.lit(True)).predict("text") == ("und", 0.0)


def test_every_labelled_language_is_learned(spark):
    # Made up for the test: 110 languages, each with a few syllables of its own.
    rng, rows = random.Random(3), []
    for i in range(110):
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(8)]
        rows += [(f"x{i:03}", " ".join(rng.choices(syllables, k=60))) for _ in range(3)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = language_id.fit_languages(docs, F.lit(True), rows_here=0)
    assert all(model.predict(text)[0] == lang for lang, text in rows)


def test_repeated_vectors_take_one_place(spark):
    rng = random.Random(9)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(60)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    often = spark.createDataFrame(rows + [rows[20]] * 2 + [rows[7]] * 30, once.schema)
    best = [sorted(map(tuple, vector_search.top_inner_products(v, "vec_id % 20 = 0").collect())) for v in (once, often)]
    assert best[0] == best[1] and len(best[0]) == 60
    assert vector_search.top_inner_products(once.limit(0), "true").isEmpty()
