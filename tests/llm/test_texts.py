"""Quality rules, fingerprints, near-duplicates and languages of texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import jobs, language_id, near_duplicates
from ledgerlake.llm.fingerprints import RUN, WINDOW, compare_with_edits, fingerprint, likeness, positions, with_next
from ledgerlake.llm.near_duplicates import near_duplicate_groups
from ledgerlake.llm.quality_rules import judge_quality, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentences(draw: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randrange(1, 7))) for _ in range(words))


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated),
    )


def test_quality_counts_agree_with_a_plain_count(spark, odd_docs):
    draw = random.Random(1)
    made = [sentences(draw, draw.randrange(80), "ab") + draw.choice(["", "\n#*", " a|b\n\n", "\na b"]) * 3 for _ in range(200)]
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(made)], "doc_id long, text string")
    )
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.kept and r.base_failed)


def test_quality_keeps_plain_prose_with_all_its_columns(spark):
    good = "The house stands by the river and the people of the town like to walk there in the evening."
    rows = [(1, good, 5), (2, good.replace(" ", "### "), 5), (3, None, 5), (4, "zzq vbk " * 30 + "xkq", 5)]
    kept = keep_good(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))
    assert kept.columns == ["doc_id", "text", "n_words"]
    assert [r.doc_id for r in kept.collect()] == [1]


def test_quality_of_prose_in_other_languages(spark):
    prose = {
        "ru": "В начале лета мы поехали к озеру, где вода ещё была холодной, а лес стоял тихий и светлый",
        "pl": "Na początku lata pojechaliśmy nad jezioro, woda była jeszcze zimna i las stał cichy, a my nie mieliśmy namiotu",
        "it": "All'inizio della stagione siamo andati al lago, che era ancora freddo, e il bosco era chiaro con gli uccelli",
    }
    docs = spark.createDataFrame(list(prose.items()), "doc_id string, text string")
    assert judge_quality(docs).where("kept").count() == 3


def test_texts_with_a_long_common_run_share_a_kept_hash(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(200):
        common = sentences(draw, RUN + WINDOW - 1, "abcdefghijklmnop")
        rows.append([f"{sentences(draw, draw.randrange(30))} {common} {sentences(draw, draw.randrange(30))}" for _ in "ab"])
    pairs = spark.createDataFrame(rows, "a string, b string")
    alike = pairs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"))
    assert alike.where("near > 0").count() == 200


def test_of_equal_hashes_the_rightmost_is_kept(spark):
    same = spark.createDataFrame([("w " * 12,)], "text string")
    places = same.select(positions(fingerprint(F.col("text")))).first()[0]
    assert places == [3, 4, 5, 6, 7]


def test_fingerprints_of_edited_texts(odd_docs, no_docs):
    docs = sorted(odd_docs.collect(), key=lambda r: -r.doc_id)
    rows = {r.doc_id: r for r in compare_with_edits(odd_docs).collect()}
    for doc, following in zip(docs, docs[1:] + docs[:1]):
        text, half = doc.text or "", len(doc.text or "") // 2
        edited = text[: len(text) - half] + (following.text or "")[:half]
        got = rows[doc.doc_id]
        assert (got.n_chars, got.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got.near_edited <= 1 and 0 <= got.near_next <= 1
        if text == (following.text or ""):
            assert got.near_next == 1 and got.fingerprint == rows[following.doc_id].fingerprint
    assert compare_with_edits(no_docs).count() == 0


def test_the_next_document_is_found_across_spans(spark):
    draw = random.Random(3)
    ids = [-(2**63), -5000, -1, 0, 5, 1023, 1024, 5000, 9_000_000_000, 2**63 - 1, *(draw.getrandbits(62) for _ in range(90))]
    docs = spark.createDataFrame([(i, f"text of number {i}") for i in [*ids, None, None]], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    expected = {(i, f"text of number {after}") for i, after in zip(order, order[1:] + order[:1])}
    for one_task in (1, 2**62):
        rows = with_next(docs, one_task=one_task).collect()
        assert {(r.id, r.next_text) for r in rows if r.id is not None} == expected
        assert [(r.text, r.next_text, r.next) for r in rows if r.id is None] == [("text of number None", "", [])] * 2
        own = {r.text: r.own for r in rows}
        assert all(r.next == own[r.next_text] for r in rows if r.next_text) and len(rows) == len(docs.collect())


def plain_components(texts: dict[int, str | None]) -> dict[int, int]:
    """By comparing every pair."""
    sets = {}
    for i, text in texts.items():
        words = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = WORD.findall(words)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in texts}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i in sorted(texts):
        for j in texts:
            if j < i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: root(i) for i in texts}


def edited(draw: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[draw.randrange(len(words))] = "edited" + str(draw.randrange(10**6))
    return " ".join(words)


def test_near_duplicates_agree_with_all_pairs(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 12)  # so that nodes must be split
    draw = random.Random(4)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    passage = sentences(draw, 60)
    for _ in range(25):
        base = sentences(draw, 300)
        texts |= {1000 + len(texts) + k: edited(draw, base, draw.randrange(12)) for k in range(draw.randrange(1, 6))}
    texts |= {5000 + k: passage + " " + sentences(draw, 100) for k in range(60)}
    star = sentences(draw, 400)
    texts |= {7000 + k: edited(draw, star, 10 if k else 0) for k in range(40)}
    texts |= {8000 + k: star.upper() for k in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("node", F.lit(1))
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    expected = plain_components(texts)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(r.kept == (i == expected[i]) for i, r in got.items())


def test_near_duplicates_within_a_family_of_less_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 12)
    monkeypatch.setattr(near_duplicates, "TREES", 2)
    monkeypatch.setattr(near_duplicates, "DEPTH", 0)  # so that the family is left in large nodes
    draw = random.Random(8)
    letter, texts = sentences(draw, 300), {}
    for i in range(0, 160, 2):
        texts[i] = edited(draw, letter, 9)
        texts[i + 1] = edited(draw, texts[i], 2)
    expected = plain_components(texts)
    assert len(set(expected.values())) == 80
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == expected


def test_the_corpus_keeps_one_of_texts_that_overlap_by_four_fifths(spark):
    draw = random.Random(9)
    words = sentences(draw, 304).split(" ")
    other = [f"edited{i}" if i % 50 == 20 else word for i, word in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(other)), (3, sentences(draw, 300))]
    runs = [{tuple(t.split()[k : k + 5]) for k in range(300)} for _, t in rows]
    assert 0.8 <= len(runs[0] & runs[1]) / len(runs[0] | runs[1]) < 0.85
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [1, 3]


def test_near_duplicates_of_no_documents(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0


def languages(draw: random.Random, words: int) -> dict[str, str]:
    """Made-up languages with syllables of their own."""
    syllables = {"aa": ["ka", "lo", "mi", "tu", "the"], "bb": ["sch", "ung", "ver", "ei", "the"], "cc": ["que", "oi", "eau", "re", "the"]}
    return {
        lang: " ".join("".join(draw.choice(own) for _ in range(draw.randrange(2, 5))) for _ in range(words))
        for lang, own in syllables.items()
    }


def test_languages_of_held_out_and_mixed_texts():
    draw = random.Random(6)
    texts, labels = defaultdict(list), []
    for _ in range(40):
        for lang, text in languages(draw, 60).items():
            texts["train"].append(text)
            labels.append(lang)
    model = language_id.fit(texts["train"], labels, sequences=1500)
    tests = [(lang, text) for _ in range(30) for lang, text in languages(draw, 15).items()]
    found = language_id.predict([text for _, text in tests], language_id.WordScores(model))
    assert (found["lang"] == [lang for lang, _ in tests]).mean() > 0.97
    long, short = languages(draw, 60)["bb"], languages(draw, 20)["cc"]
    mixed = language_id.predict([f"{long} {short}", "12 34 !?", None, "", "12 ½", "½ ② Ⅷ"], language_id.WordScores(model))
    assert mixed["lang"].tolist() == ["bb", "und", "und", "und", "und", "und"]
    assert 0.6 < mixed["score"][0] < 0.9 and mixed["score"][1] == 0
    assert (model.transitions.diagonal() > model.transitions.mean(axis=1)).all()


def test_language_job_on_odd_rows(odd_docs, no_docs):
    model = language_id.fit_language_model(odd_docs)
    rows = language_id.identify_languages(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert {r.lang_pred for r in rows} == {"en", "und"}
    assert language_id.identify_languages(no_docs, model).count() == 0


def test_languages_without_labelled_texts(spark, odd_docs, no_docs, tmp_path):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    rows = language_id.identify_languages(odd_docs, language_id.fit_language_model(unlabelled)).collect()
    assert len(rows) == odd_docs.count() and {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.document_languages(spark, str(tmp_path)).count() == 0
    assert corpus_pipeline.known_language(spark, no_docs, str(tmp_path)).count() == 0
