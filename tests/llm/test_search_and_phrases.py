"""Ranked search, set phrases and fingerprint groups against plain recomputations, on small tables made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorlake.llm import fingerprints, language, phrases, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, rank string, name string, term string, n string"


def made_up_rows() -> list[tuple]:
    """Invented documents in a small vocabulary: copies, near copies, nulls, odd characters, one long text, clashing columns."""
    rng = random.Random(11)
    common = ["".join(rng.choices("aeinorst", k=rng.randint(1, 4))) for _ in range(40)]

    def prose(n: int) -> str:
        return "".join(rng.choice(common) + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\t"]) for _ in range(n))

    base = prose(400).split(" ")
    texts = [" ".join(base), " ".join(base), " ".join(base).upper()]
    for k in range(30):
        words = base[:]
        for _ in range(k % 6 + 1):
            words[rng.randrange(len(words))] = "Changed"
        texts.append(" ".join(words))
    texts += [prose(rng.randint(1, 120)) for _ in range(60)]
    texts += [None, "", " \n\t ", "...", "one two", "one two", "İstanbul ÉTÉ été ünï€ code", "\x0bx\x0cy\rz", prose(20_000)]
    rows = [(i, t, ["en", "de", None][i % 3], "x", "y", "z", "w") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "No id here", "und", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5)


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(r[0], Counter(terms_of(r[1]))) for r in rows]
    texts, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in held:
            score = 0
            for term in set(terms_of(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * df[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * (10 + 90 * c.total() * texts // length)))
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        found += [(item, i + 1, None if no_id else doc, -s) for i, (s, no_id, doc) in enumerate(sorted(scores)[:k])]
    return found


@pytest.mark.parametrize("few", [0, 10**6])
def test_search_finds_the_best_of_all(spark, docs, monkeypatch, few):
    rows = made_up_rows()
    items = [(1, rows[0][1]), (2, rows[40][1]), (2, "ONE two"), (3, None), (4, "..."), (5, "not0there"), (6, rows[-3][1]), (None, "été no id")]
    by_terms = ranked_search.few_terms
    monkeypatch.setattr(ranked_search, "few_terms", lambda terms: by_terms(terms, few))
    for k in (3, 200):
        got = ranked_search.search(docs, spark.createDataFrame(items, "item_id int, text string"), k)
        assert Counter(map(tuple, got.collect())) == Counter(plain_search(rows, items, k))


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def plain_phrases(rows: list[tuple], min_count: int, longest: int) -> set[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for r in rows:
        lang = r[2] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r[1] or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {
            p[i : i + k]
            for p, a in often.items()
            for k in range(2, len(p))
            for i in range(len(p) - k + 1)
            if 100 * a >= 80 * f[p[i : i + k]]
        }
        for p in set(often) - inside:
            cuts = [(2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.add((lang, " ".join(p), f[p], f[p[:k]], f[p[k:]], words[lang], score))
    return out


@pytest.mark.parametrize("longest", [4, 5])
def test_phrases_match_a_plain_count(docs, monkeypatch, longest):
    monkeypatch.setattr(phrases, "BITS", 1 << 10)  # groups share bits of the table
    found = phrases.mine_phrases(docs, min_count=12, longest=longest)
    expected = plain_phrases(made_up_rows(), 12, longest)
    assert len(expected) > 100
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    top = phrases.top_phrases(found, 7).where("lang = 'en'").orderBy("rank").collect()
    best = sorted((-x[6], -x[2], x[1].encode()) for x in expected if x[0] == "en")[:7]
    assert [(-r.score, -r.a, r.phrase.encode()) for r in top] == best
    assert [r["rank"] for r in top] == list(range(1, 8))


def test_no_phrases_in_an_empty_table(docs):
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [words] if 0 < len(words) < 3 else [words[i : i + 3] for i in range(len(words) - 2)]
    hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(bits: list[int]) -> list[int]:
    """For each fingerprint, the first one that links lead to."""
    group = list(range(len(bits)))
    for _ in bits:
        before = group[:]
        for i, a in enumerate(bits):
            group[i] = min(group[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 3)
        if group == before:
            break
    return group


def test_fingerprint_groups_match_a_plain_comparison(docs):
    rows = sorted((r for r in made_up_rows() if r[0] is not None), key=lambda r: r[0])
    bits = [plain_fingerprint(r[1]) for r in rows]
    expected = [(r[0], b, rows[g][0]) for r, b, g in zip(rows, bits, groups_of(bits))]
    assert len({g for _, _, g in expected}) < len(rows) - 20
    got = fingerprints.fingerprint_groups(docs.where("doc_id is not null")).collect()
    assert Counter((r.doc_id, r.bits % 2**64, r.component_id) for r in got) == Counter(expected)
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


def test_every_link_between_fingerprints_is_found(spark):
    """Dense groups: fingerprints made up by flipping a few bits of some centres."""
    rng = random.Random(3)
    bits = {0, 2**64 - 1}
    for _ in range(6):
        centre = rng.getrandbits(64)
        bits |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for _ in range(60)}
    bits = sorted(bits)
    signed = [b - 2**64 if b >= 2**63 else b for b in bits]
    found = fingerprints.link_fingerprints(spark.createDataFrame([(b, rng.randint(1, 3)) for b in signed], "bits bigint, n bigint"))
    component = {r.node: r.component for r in found.collect()}
    got = [component.get(b, b) for b in signed]
    group = groups_of(bits)
    assert len(set(group)) > 8
    assert len(set(zip(got, group))) == len(set(group)) == len(set(got))


def test_a_text_of_very_many_letters_leaves_others_alone(spark):
    texts = [(1, "the cat and the hat", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "123", "en")]
    odd = (5, "".join(map(chr, range(0x4E00, 0x4E00 + 20_000))), "zh")
    schema = "doc_id int, text string, lang string"
    profiles = language.learn_profiles(spark.createDataFrame([*texts[:2], odd], schema).coalesce(1))
    alone = language.identify(spark.createDataFrame(texts, schema).coalesce(1), profiles).collect()
    beside = language.identify(spark.createDataFrame([odd, *texts], schema).coalesce(1), profiles).collect()
    assert [r.lang_pred for r in beside] == ["zh", "en", "de", "und", "und"]
    assert [(r.doc_id, r.lang_pred, pytest.approx(r.score, abs=1e-5)) for r in alone] == [tuple(r) for r in beside[1:]]


def test_registered_jobs_return_a_row_for_every_document(spark, sf_small):
    texts = spark.read.parquet(f"{sf_small}/documents.parquet")
    marked = fingerprints.document_fingerprints(spark, sf_small)
    assert marked.count() == texts.count()
    assert marked.where(~F.col("fingerprint").rlike("^[0-9a-f]{16}$") | (F.col("component_id") > F.col("doc_id"))).isEmpty()
    best = ranked_search.benchmark_matches(spark, sf_small)
    assert best.groupBy("item_id").count().where("count > 10").isEmpty()
    assert phrases.document_phrases(spark, sf_small).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_word_relations_have_a_row_for_each_text(docs):
    """However large a table is, no row or batch of rows gathers many texts."""
    texts = [t for _, t, *_ in docs.select("doc_id", "text").collect()]
    counts = phrases.count_words(docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))).where("word is not null")
    relation = phrases.frequent_words_relation(docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")), counts)
    sizes = sorted(r[0] for r in relation.select(F.size("name")).collect())
    words = (re.findall(r"[^\x20\t.,;:!?\n\x0b\x0c\r]+", t or "") for t in texts)
    assert sizes == sorted(n for n in map(len, words) if n)


def test_fingerprint_groups_send_no_table_to_all_executors(docs):
    plan = fingerprints.fingerprint_groups(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
