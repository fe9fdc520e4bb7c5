"""Operators on single texts, against plain versions of what they compute."""

import base64
import collections
import hashlib
import math
import random
import re
import time
import weakref

import numpy as np
import pytest
import tiktoken

from pyspark.sql import functions as F

from starmart.llm import byte_bpe, decontamination, html_text, language_mix, quality_model, quality_rules, suffix_tree_lm
from tests.llm.texts import odd_documents, prose

TEXTS = [prose(1), "", None, " \n\t ", "one", "MiXed CASE 12,5 é 日本", "a b c d e a b c d e\nx\n\nx\n", prose(2, 4000), prose(1)]


def _passages(docs, items):
    """Words, words hit and item ids of each text, by looking at every window."""
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    upper = {i: i + 32 for i in range(65, 91)}

    def words(t):
        return pattern.findall((t or "").translate(upper))

    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        size = min(13, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[k:k + size])].add(item)
    out = []
    for text in docs:
        w, hit, ids = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (x := tuple(w[k:k + size])) in windows:
                    hit.update(range(k, k + size))
                    ids |= windows[x]
        out.append((len(w), len(hit), sorted(ids)))
    return out


def test_passages_equal_plain_search():
    r = random.Random(2)
    for _ in range(60):
        vocabulary = "a b c dd É Zz 9".split()[:r.randrange(1, 8)]
        items = [(str(k), " ".join(r.choice(vocabulary) for _ in range(r.choice([0, 1, 3, 13, 20, 40]))))
                 for k in range(r.randrange(6))]
        docs = [None] + ["-".join(r.choice([*vocabulary, "q"]) for _ in range(r.randrange(80))) + " "
                         + (items[0][1] if items else "") for _ in range(10)]
        found = decontamination.Passages([x for x in items if x[1]]).find(docs)
        hits = [sum(e - s for s, e in zip(*x, strict=True)) for x in zip(found.starts, found.ends, strict=True)]
        assert list(zip(found.n_words, hits, found["items"], strict=True)) == _passages(docs, items)


def test_contamination_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 200)
    items = [(1, prose(5, 30)), (1, prose(6, 30)), (None, prose(7, 20)), (3, None), (4, "")]
    docs = odd_documents(spark, [f"{prose(8)} {items[0][1]} {items[2][1]}", prose(9), None, ""])
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.row.doc_id: r for r in decontamination.judge_documents(docs, benchmark).collect()}
    assert (got[0].n_words, got[0].n_hit, got[0]["items"], got[0].contaminated) == (170, 50, ["", "1"], True)
    assert got[0].longest == 30 and got[1].longest == 0
    assert not (got[1].contaminated or got[2].contaminated) and got[2].n_words == 0
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_blocks_of_a_benchmark_find_what_one_does(spark, monkeypatch):
    items = [(i % 30, prose(i, 5 + i % 40)) for i in range(40)] + [(50, prose(3, 8)), (None, "é 日本 ÀB-c"), (51, None)]
    texts = [f"{prose(100 + i)} {items[i][1]} {items[(i * 7) % 40][1]}" for i in range(40)] + ["É é 日本 Àb c", "", None]
    docs = odd_documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def judged():
        return sorted(map(repr, decontamination.judge_documents(docs, benchmark).drop("longest_at", "spans").collect()))

    whole = judged()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1500)
    assert judged() == whole and len(whole) == len(texts) + 2


def test_ids_equal_tiktoken():
    ranks = byte_bpe.rank_file()
    encode, table = byte_bpe.compiled(ranks), byte_bpe.token_table(ranks)
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    r = random.Random(5)
    bits = ["a", "aa", "é", "日本", "\u0301", "==", "--", "  ", "\n", "1", "23", "the", "tion", "😀", "_", "'s", "...", "<|endoftext|>"]
    texts = [x for x in TEXTS if x is not None]
    texts += ["".join(r.choice(bits) for _ in range(r.randrange(40))) for _ in range(2000)]
    texts += [c * n for c in "a=-x0 é" for n in (1, 63, 64, 65, 129, 700)]
    for text in texts:
        ids = encode(text)
        assert ids == np.array(plain.encode_ordinary(text), "<u4").tobytes(), text[:80]
        assert "".join(byte_bpe.decode_stream(np.frombuffer(ids, "<u4").tolist(), table, chunk=3)) == text


def test_tokens_round_trip(spark):
    docs = odd_documents(spark, TEXTS)
    ranks = byte_bpe.rank_file()
    encoded = byte_bpe.encode_documents(docs, ranks)
    again = byte_bpe.decode_documents(encoded.select("row", "ids"), ranks).collect()
    assert len(again) == len(TEXTS) + 2 and all(r.decoded == (r.row.text or "") for r in again)
    assert all(r.decoded == (r.row.text or "") for r in encoded.collect())
    digests = {r.doc_id: r for r in byte_bpe.token_digests(docs, ranks).collect()}
    assert digests[2].n_tokens == 0 and digests[2].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert byte_bpe.encode_documents(docs.limit(0), ranks).count() == 0


def _statistics(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = collections.Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_token_tables_are_freed_with_their_vocabulary():
    vocabulary = byte_bpe.Vocabulary(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    assert byte_bpe.decoded_text(vocabulary.encoder("a word"), vocabulary.table) == "a word"
    encoder = weakref.ref(vocabulary.encoder)
    del vocabulary
    assert encoder() is None


def test_quality_rules(spark):
    noise = " ".join(f"{w.upper()}!!###" for w in prose(3).split())
    texts = [*TEXTS, noise, "# | <b> $5 & 7% *", "w " * 30, *[f"the {prose(i)} of and" for i in range(20, 60)]]
    docs = odd_documents(spark, texts)
    judged = {r.row.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        r = judged[i]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == _statistics(text), text
        assert r.base_failed == (got[0] < 10 or got[4] > 0.2 * got[0])
    assert not judged[len(TEXTS)].kept and not judged[2].kept
    assert all(judged[i].kept for i in range(len(TEXTS) + 3, len(texts)))
    plan = quality_rules.judge_quality(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_rare_languages_have_their_own_reference(spark):
    r = random.Random(6)
    rows = [(i, " ".join(r.choice("the of and to in is that it for".split()) for _ in range(60)), "x") for i in range(300)]
    # A language of two long texts, one of a single short text, and a text without a language.
    rows += [(300, prose(1, 3000), "y"), (301, prose(2, 3000), "y"), (302, prose(3).upper(), "z"), (303, prose(4).upper() + " 1$" * 9, None)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    found = {x.row.doc_id: x for x in judged.where("row.doc_id >= 300").collect()}
    assert found[300].kept and found[301].kept and found[300].distance < 0.1
    assert found[302].kept and found[302].distance is None
    assert found[303].distance > 0.1


def _distance(text, texts):
    """Mean Jensen-Shannon distance of a text's characters and common words from those of all texts."""
    def classes(ts):
        solid = "".join("".join(t.split()) for t in ts)
        kinds = collections.Counter("capital" if c.isupper() else "letter" if c.isalpha() else "digit" if c in "0123456789"
                                    else "rest" for c in solid)
        return kinds + collections.Counter(space=sum(map(len, ts)) - len(solid))

    words = collections.Counter(w for t in texts for w in t.lower().split())
    common = [w for w, n in words.items() if n >= 0.005 * words.total() and any(map(str.isalpha, w))]
    common = set(sorted(common, key=lambda w: (-words[w], w))[:20])

    def frequent(ts):
        return collections.Counter(w if w in common else None for t in ts for w in t.lower().split())

    def apart(a, b):
        p, q = ({k: n / x.total() for k, n in x.items()} for x in (a, b))
        return math.sqrt(sum(x[k] * math.log2(2 * x[k] / (x[k] + y.get(k, 0))) for x, y in ((p, q), (q, p)) for k in x) / 2)

    return (apart(classes([text]), classes(texts)) + apart(frequent([text]), frequent(texts))) / 2


def test_distances_from_languages_equal_plain_version(spark):
    # Languages made up of invented words, none of which the library could know.
    r = random.Random(8)
    words = {n: [prose(1000 * n + i, 1).title() if i % 9 == 0 else prose(1000 * n + i, 1) + "ky"[n] for i in range(300)] for n in (0, 1)}
    rows = [(i, " ".join(r.choices(words[i % 2], [1 / (k + 1) for k in range(300)], k=r.randrange(60, 200))) + " 12 | –", f"l{i % 2}")
            for i in range(160)]
    texts = {name: [t for _, t, n in rows if n == name] for name in ("l0", "l1")}
    unlabelled = [(1000 + i, t, None) for i, t, _ in rows[:4]]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows + unlabelled, "doc_id bigint, text string, lang string"))
    found = {x.row.doc_id: x.distance for x in judged.collect()}
    assert len(found) == 164
    for i, text, name in rows:
        assert found[i] == pytest.approx(_distance(text, texts[name]), abs=1e-6)
    for i, text, _ in unlabelled:
        assert found[i] == pytest.approx(min(_distance(text, t) for t in texts.values()), abs=1e-6)


def test_language_mixtures(spark):
    words = {"x": "the of and that with have".split(), "y": "der und nicht für auch über".split(), "z": "que los para una más ción".split()}
    r = random.Random(1)

    def text(lang, n=60):
        return " ".join(r.choice(words[lang]) for _ in range(n))

    rows = [(i, text("xyz"[i % 3]), "xyz"[i % 3]) for i in range(90)]
    learned = language_mix.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert learned[0] == ["x", "y", "z"]
    docs = odd_documents(spark, [text("y"), text("x", 40) + " " + text("z", 80), None, "", "12 34 !", "THE of"])
    found = {r.row.doc_id: r for r in language_mix.identify(docs, *learned).collect()}
    assert found[0].languages == ["y"] and found[1].languages == ["z", "x"] and found[5].languages == ["x"]
    assert abs(found[1].shares[0] - 2 / 3) < 0.1
    assert all(found[i].languages == [] for i in (2, 3, 4))
    nothing = language_mix.learn_languages(docs.limit(0))
    assert all(r.languages == [] for r in language_mix.identify(docs, *nothing).collect())


def test_rare_languages_are_learned(spark):
    rows = [(i, "the of and that with have", "x") for i in range(6000)] + [(i, "der und nicht für auch über", "y") for i in range(5)]
    learned = language_mix.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert learned[0] == ["x", "y"]
    found = language_mix.identify(spark.createDataFrame([("nicht über und",)], "text string"), *learned).first()
    assert found.languages == ["y"]


def test_texts_without_letters_have_no_language(spark):
    training = spark.createDataFrame([(i, "the of and – “that”", "x") for i in range(9)], "doc_id bigint, text string, lang string")
    texts = ["— 12 € —", "“…”", "🙂 ❤️ 5 ½", "٣ ²", "the — of", "“that”"]
    docs = odd_documents(spark, texts)
    found = {r.row.doc_id: r.languages for r in language_mix.identify(docs, *language_mix.learn_languages(training)).collect()}
    assert [found[i] for i in range(6)] == [[], [], [], [], ["x"], ["x"]]
    assert {r.doc_id: r.lang for r in language_mix.name_languages(docs.withColumn("lang", F.lit(None).cast("string")), training)
            .collect()} == {4: "x", 5: "x"}


def test_texts_stay_whatever_is_labelled(spark):
    rows = [(i, f"the of and {prose(i, 9)}", None) for i in range(500)]
    unlabelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = language_mix.name_languages(unlabelled, unlabelled)
    assert kept.count() == 500 and kept.where("lang IS NOT NULL").count() == 0
    # One labelled text is enough to learn a language.
    labelled = unlabelled.unionByName(spark.createDataFrame([(-1, "der und nicht", "y"), (-2, "the of and", "x")], unlabelled.schema))
    assert {r.lang for r in language_mix.name_languages(labelled, labelled).where("doc_id >= 0").collect()} <= {"x", "y"}


def test_many_languages(spark):
    r = random.Random(3)
    words = {f"l{i:02d}": ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(8)] for i in range(40)}

    def text(*languages):
        return " ".join(r.choice(words[name]) for name in languages for _ in range(60))

    learned = language_mix.learn_languages(spark.createDataFrame([(text(n), n) for n in words], "text string, lang string"))
    assert learned[0] == sorted(words)
    shares, filled = language_mix.mixtures([text(n) + " " for n in words] + [text("l03", "l17")], learned[1])
    assert filled.all() and [learned[0][i] for i in shares[:-1].argmax(axis=1)] == list(words)
    assert {learned[0][i] for i in shares[-1].nonzero()[0]} == {"l03", "l17"}


def test_quality_model_on_held_out_rows(spark):
    texts = [prose(i) if i % 2 else prose(i).upper() + " $$$" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = [(i, i % 2) for i in range(300)] + [(None, 1), (5, None)]
    trees = quality_model.learn_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"), most_samples=250)
    scores = {r.row.doc_id: r.score for r in quality_model.score_quality(docs, trees).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(300, 400))
    odd = quality_model.score_quality(odd_documents(spark, TEXTS), trees).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    unlabelled = quality_model.learn_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in quality_model.score_quality(docs, unlabelled).collect()} == {0.5}


def _plain_tree(texts):
    """The chance of a byte after a context, by the tree's definition."""
    streams = [b"\n" + b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    counts = collections.defaultdict(collections.Counter)
    for stream in streams:
        for i in range(1, len(stream)):
            for depth in range(min(i, 5) + 1):
                counts[stream[i - depth:i]][stream[i]] += 1
    known = {b"": [(counts[b""][c] + 1) / (counts[b""].total() + 256) for c in range(256)]}

    def chances(context):
        while context not in known:
            context = context[1:]
        return known[context]

    for context in sorted(counts, key=len)[1:]:
        seen, n, shorter = counts[context], counts[context].total(), chances(context[1:])
        if n >= 64 and sum(k * math.log(k / n / shorter[c]) for c, k in seen.items()) >= 8:
            known[context] = [(seen[c] + len(seen) * shorter[c]) / (n + len(seen)) for c in range(256)]
    return lambda stream: sum(math.log10(chances(stream[max(0, i - 5):i])[stream[i]]) for i in range(1, len(stream)))


def test_tree_scores_equal_plain_version(spark):
    training = [prose(i, 200) for i in range(60)] + [None, ""]
    entries = suffix_tree_lm.learn_tree(spark.createDataFrame([(t,) for t in training], "text string"))
    texts = [prose(500, 300), "", prose(501), None, "Zq é unseen 12", "x"]
    score = _plain_tree(training)
    want = [score(b"\n" + b" ".join((t or "").encode().lower().split()) + b"\n") for t in texts]
    for most in (1 << 30, entries.count() // 5):
        parts = list(suffix_tree_lm.tree_parts(entries, most))
        assert len(parts) == (1 if most == 1 << 30 else 6)
        assert np.allclose(sum(part.score(texts) for part in parts), want, rtol=1e-4)


def test_scores_dont_depend_on_the_parts(spark):
    docs = odd_documents(spark, [*TEXTS, *(prose(i, 300) for i in range(20))])
    one, many = ({(r.row.doc_id, round(r.score, 2), r.n_known) for r in suffix_tree_lm.score_texts(docs, docs, most_entries=n).collect()}
                 for n in (1 << 30, 500))
    assert one == many and len(one) > 20


def test_tree_beats_single_words_on_held_out_documents(spark, data_dir):
    held_out = suffix_tree_lm.document_likelihoods(spark, f"{data_dir}/sf0.1").where("held_out")
    tree, words = held_out.selectExpr("sum(score)", "sum(base_score)").first()
    assert 0 > tree > words


def test_single_word_scores_equal_plain_count(spark):
    docs = odd_documents(spark, TEXTS)
    training = docs.where("doc_id % 3 != 2")
    counts, tokens = collections.Counter(), 0
    for r in training.collect():
        found = [*(r.text or "").encode().lower().split(), "end"]
        counts.update(found)
        tokens += len(found)
    for r, text in [(r, dict(enumerate(TEXTS))[r.row.doc_id or 0]) for r in
                    suffix_tree_lm.score_texts(docs, training, most_sent=5).collect()]:
        found = [*(text or "").encode().lower().split(), "end"]
        want = sum(math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in found)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(counts[w] > 0 for w in found), tokens)
        assert r.base_score == pytest.approx(want)


PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
<div id=main><div class="post-{n} entry"><h2>Title &amp; more</h2><p>One  two<br>three <a href="x">link</a>.<p>Second &lt;b&gt;
block<script>if(a<b){{"</p>"}}</script><form>go</form><p>{text}</div><div class="comments"><p>first!</p></div></div><footer>c"""


def test_main_text_by_consensus(spark):
    text = "Title & more\n\nOne two three link.\n\nSecond <b> block\n\n"
    pages = [(i, f"http://a.example/{i}", PAGE.format(n=i, text=prose(i, 40))) for i in range(5)]
    # On this page the comments are longer than the article; the host's other pages tell them apart.
    pages.append((5, "http://a.example/5", PAGE.format(n=5, text="x").replace("first!", prose(9, 300)).replace('class="comments"', "id=c")))
    pages += [(6, None, None), (7, "no host", ""), (8, "http://b.example/", "<p>only text"), (8, "http://b.example/", "<p>only text")]
    got = html_text.main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    found = {r.row.page_id: r.text for r in got}
    assert len(got) == len(pages) and found[6] == found[7] == "" and found[8] == "only text"
    assert all(found[i] == text + prose(i, 40) for i in range(5)) and found[5] == text + "x"
    assert html_text.main_text(spark.createDataFrame([], "url string, html string")).count() == 0


@pytest.mark.parametrize("article", [
    "<article><h1>Title</h1><p>Lead</p><div class=body><p>{0}</div></article>",
    "<div class=post><h1>Title</h1><p>Lead</p><div class=wrap><div class=body><p>{0}</div></div></div>",
    "<main><section class=intro><h1>Title</h1><p>Lead</section><section class=rest><p>{0}</section></main>"])
def test_whole_article_is_the_main_text(spark, article):
    links = "<div class=tags><a href=x>more of this</a> <a href=y>and that</a></div>"
    pages = [(i, f"http://a.example/{i}", f"<body><div id=page>{article.format(prose(i, 90))}</div>{links}") for i in range(3)]
    got = html_text.main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.row.page_id: r.text for r in got} == {i: f"Title\n\nLead\n\n{prose(i, 90)}" for i in range(3)}


@pytest.mark.parametrize("page", [
    "<div class='elementor-widget'>{0}</div>",
    "<div class='has-sidebar'><div class=content>{0}</div><div class='sidebar'>Other things</div></div>",
    "<form action=x><div>{0}</div><label>Name</label><input><button>Go</button></form>",
    "<section id='social'>{0}</section><div class='footer'>Imprint</div>",
    "<div class=post>{0}</div><div id=comments><article class=comment>{1}</article></div>"])
def test_names_alone_dont_hide_an_article(page):
    article = f"<header class='entry-header'><h1>Title</h1></header><p>{prose(1, 90)}</p><p>{prose(2, 60)}</p>"
    html = f"<body><nav><a href=x>Home</a></nav>{page.format(article, prose(3, 900))}</body>"
    assert html_text.extract_text(html, None) == f"Title\n\n{prose(1, 90)}\n\n{prose(2, 60)}"


def test_unclosed_elements_take_little_time():
    start = time.process_time()
    assert html_text.extract_text("<div class='a'>x " * 20000, None).count("x") == 20000
    assert time.process_time() - start < 5
