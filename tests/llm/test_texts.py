"""Operators on texts against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np

import corpus_pipeline
from sluice.llm import bpe, decontamination, near_duplicates, quality, repeated_passages, secrets, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for i in sorted(sets):
        for j in sets:
            shared = len(sets[i] & sets[j])
            if j < i and shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = by_id(near_duplicates.group_near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in texts}
    assert near_duplicates.group_near_duplicates(docs.limit(0)).isEmpty()


def test_near_duplicates_are_linked_through_the_text_they_were_copied_from(spark):
    rng = random.Random(11)

    def edited(words):
        """A copy that still links to its source, but not to the source's other copies."""
        out = list(words)
        for at in rng.sample(range(5, 395, 6), 11):
            out[at] = f"new{rng.randrange(10**9)}"
        return out

    source = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    branch = edited(source)
    texts = [*(edited(source) for _ in range(300)), source, *(edited(branch) for _ in range(300)), branch]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in got.collect()} == {0}


def test_near_duplicates_are_found_among_many_texts_of_one_template(spark):
    rng, rows = random.Random(12), []
    for n_common, n_own, n_shared in ((27, 5, 1), (250, 50, 8)):  # similar only if they also share the first own words
        common = [f"w{rng.randrange(10**9)}" for _ in range(n_common)]
        for _ in range(300):
            shared = [f"w{rng.randrange(10**9)}" for _ in range(n_shared)]
            rows += [" ".join([*common, *shared, *(f"w{rng.randrange(10**9)}" for _ in range(n_own - n_shared))]) for _ in range(2)]
    order = rng.sample(range(len(rows)), len(rows))
    docs = spark.createDataFrame([(order[i], text) for i, text in enumerate(rows)], "doc_id long, text string")
    got = by_id(near_duplicates.group_near_duplicates(docs))
    assert [got[order[i]]["component_id"] for i in range(len(rows))] == [min(order[i], order[i ^ 1]) for i in range(len(rows))]


def test_repeated_passages_match_all_windows(docs, texts):
    first, want = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    assert {i: (r["n_words"], r["n_removed"], r["kept_text"]) for i, r in got.items()} == want
    assert sum(n for _, n, _ in want.values()) > 1000


def test_encoding_matches_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    rng = random.Random(5)
    odd = ["Don't <|endoftext|> STOP!!! 123 ΣΑΣ İ e\u0301 漢字 😀\x1cx\xa0y", *("".join(rng.choices("aA'sé#1. tl", k=300)) for _ in range(50))]
    rows = dict(enumerate([*texts.values(), *odd]))
    got = by_id(bpe.encode_documents(spark.createDataFrame(list(rows.items()), "doc_id long, text string")))
    for i, text in rows.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], dtype="<u4").tolist() == ids
        assert got[i]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_pipeline_decodes_what_it_encodes(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    _, encode = corpus_pipeline.STAGES[-1]
    got = by_id(encode(spark, docs, ""))
    assert got.keys() == texts.keys()
    for row in got.values():
        ids = np.frombuffer(row["ids"], dtype="<u4").tolist()
        assert row["n_tokens"] == len(ids) and row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_secrets_match_plain_expressions(spark):
    # Invented credentials.
    rows = [None, "", "é API_KEY: 'abc123' x\ntoken=short token = " + "0a" * 20, "AKIA" + "Z9" * 8 + " akia", "ghp_" + "aB3" * 12, "password=\nhunter22", "secret" * 5000]
    got = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    for i, text in enumerate(rows):
        spans = [
            (m.start(), secrets.KINDS.index(kind), f"{kind}:{m.start()}:{m.end()}")
            for kind, (pattern, flags, group, least) in secrets.RULES.items()
            for m in re.finditer(pattern, text or "", flags | re.ASCII)
            if len(m[group]) >= least
        ]
        assert got[i]["spans"] == ",".join(s for _, _, s in sorted(spans))
        base = ",".join(s for _, kind, s in sorted(spans) if kind < 3)
        assert got[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    clean = secrets.redact_secrets(spark.createDataFrame([("a token=abcdef1 b",), (None,)], "text string")).collect()
    assert [r["text"] for r in clean] == ["a [REDACTED] b", None]


def test_private_keys_are_cut_out_to_their_last_line():
    # Invented keys.
    body = "\n".join(["MIIE" + "aB3/" * 15] * 3 + ["xy=="])
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    whole = f"{first}\n{body}\n{last}"
    texts = [
        f"é\n{whole}\nthen {whole} end",
        f"a {first}\r\nProc-Type: 4,ENCRYPTED\r\n\r\n" + body.replace("\n", "\r\n") + "\r\nplain words",
        '{"key": "' + whole.replace("\n", "\\n") + '"}',
        f"{first} starts a key\nplain words",
        f"{first}\n{body}",
        f"A key starts with {first} and, after many lines, ends with {last} as a rule.",
        "> " + whole.replace("\n", "\n> ") + "\n> so they wrote",
        f"{whole.replace(chr(10), ' ')} on one line",
    ]
    clean = [secrets.redact(t, s) for t, s in zip(texts, secrets.secret_spans(texts), strict=True)]
    mark = secrets.REDACTED
    assert clean == [
        f"é\n{mark}\nthen {mark} end",
        f"a {mark}\r\nplain words",
        f'{{"key": "{mark}"}}',
        f"{mark} starts a key\nplain words",
        mark,
        f"A key starts with {mark} and, after many lines, ends with {last} as a rule.",
        f"> {mark}\n> so they wrote",
        f"{mark} on one line",
    ]


def test_toxicity_is_learnt_and_held_out_texts_are_told_apart(spark):
    rng, rows = random.Random(3), []
    for i in range(1200):
        words = [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnop") for _ in range(60)]
        if i % 5 == 0:  # stand-ins for insults
            words[7:9] = rng.sample(["nasty", "vile", "awful"], 2)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(data.select("doc_id", "text"), data.where("doc_id < 800").select("doc_id", "toxic"))
    score = toxicity.toxicity_scorer(spark, model)
    held = data.where("doc_id >= 800").select("toxic", score("text").alias("score")).collect()
    assert sum((r["score"] >= toxicity.CUT) == (r["toxic"] == 1) for r in held) > 0.97 * len(held)
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(score("text")).collect()
    assert all(0 <= r[0] < toxicity.CUT for r in empty)
    assert not toxicity.train_toxicity_model(data.limit(0).select("doc_id", "text"), data.select("doc_id", "toxic")).any()


def test_quality_measures_and_verdicts(spark, docs, texts):
    got = by_id(quality.judge_quality(docs))
    for i, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = {g: grams.count(g) for g in set(grams)} if len(grams) < 1000 else {}
        again = {k + j for k, g in enumerate(grams) if seen.get(g, 1) > 1 for j in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert got[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[i]["n_recent"] == sum(w in words[max(0, k - 50) : k] for k, w in enumerate(words))
        assert not seen or got[i]["n_repeat_words"] == len(again)
        assert not seen or got[i]["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    prose = texts[5]
    junk = {100: prose, 101: " ".join(w + "###" for w in prose.split()), 102: "word " * 90, 103: prose.upper()}
    got = by_id(quality.judge_quality(spark.createDataFrame(list(junk.items()), "doc_id long, text string")))
    assert [got[i]["kept"] for i in junk] == [True, False, False, False]
    assert quality.judge_quality(docs.limit(0)).isEmpty()


def test_doubtful_quality_rules_are_outvoted(spark, texts):
    prose = texts[5]
    few_words = random.Random(8).choices(sorted({*prose.split()})[:2000], k=30_000)
    rows = [
        (0, prose),
        (1, " ".join("".join(prose.split()[k : k + 5]) for k in range(0, 400, 5))),  # a script that parts no words
        (2, " ".join(few_words)),  # long, with the vocabulary of a short text
        (3, "".join(w + "!! " for w in prose.upper().split())),
    ]
    got = by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1]["word_chars"] / got[1]["n_words"] > quality.RULES["word_length"][3]
    assert [got[i]["kept"] for i in range(4)] == [True, True, True, False]


def test_learnt_accuracies_change_quality_verdicts():
    doubts = np.array([doubt for *_, doubt in quality.RULES.values()])
    votes = np.ones((3, len(doubts)))
    votes[1:, -1] = -1
    votes[2, :2] = -1
    alone, with_others = (quality.learn_posteriors(votes, np.array(counts, dtype=float), doubts)[1] for counts in ([900, 100, 0], [900, 5, 900]))
    assert with_others < 0.5 < alone  # the last rule is believed where it sides with sure ones


def test_edited_copies_of_benchmark_items_are_found(spark, texts):
    items = {k: " ".join(texts[4].split()[60 * k : 60 * k + 40]) for k in range(12)}
    rows = []
    for k, item in items.items():
        words = item.split()
        words[3::6] = ["other"] * len(words[3::6])
        del words[20]
        rows.append((k, f"{texts[5]} {' '.join(words)} {texts[10]}"))
    rows += [(100, texts[5]), (101, None), (102, ""), (103, " ".join(items[0].split()[:6]) + " " + texts[10])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, "two words")], "item_id long, text string")
    got = decontamination.find_contamination(docs, benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(k, k) for k in items]
    assert decontamination.find_contamination(docs, benchmark.limit(0)).isEmpty()


def test_edited_copies_are_found_beside_verbatim_ones(spark):
    rng = random.Random(2)
    item = [f"w{rng.randrange(10**6)}" for _ in range(40)]
    edited = [f"new{k}" if k % 5 == 2 else w for k, w in enumerate(item)]
    rows = [(i, " ".join(words)) for i, words in enumerate([item, item, item, edited])]
    got = decontamination.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, rows[0][1])], "item_id long, text string")
    )
    assert {r["doc_id"]: round(r["score"], 2) for r in got.collect()} == {0: 1.0, 1: 1.0, 2: 1.0, 3: 0.7}


def test_no_alignment_scores_above_its_bound():
    rng = np.random.default_rng(4)
    for _ in range(300):
        passage, item = (rng.integers(0, 9, rng.integers(1, 30)).astype(np.uint64) for _ in range(2))
        assert decontamination.align(passage, item) <= decontamination.most(passage, item) + 1e-9


def test_items_of_three_words_are_found(spark):
    docs = spark.createDataFrame([(0, "so one two three four"), (1, "one two four")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "One two three"), (8, "five six seven eight nine")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_contamination(docs, items).collect()] == [(0, 7, 1.0)]
