"""Corpus operators against brute force on small tables that hold null, empty, repeated and very long texts."""

import datetime
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from periodix.llm import decontaminate, exact_dedup, jobs, line_dedup, mixing, near_duplicates, pseudonyms, repeated_passages
from periodix.llm.components import components
from periodix.session import checkpoint_root, run_folder

SCHEMA = "doc_id bigint, text string, source string, size string"


def table(spark, texts):
    """Documents with an extra column whose name some operators use themselves."""
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["red", "blue", "green", "tall", "Short", "été", "7", "old", "new", "far"]
    out = [None, "", " \n\t", "one", "One two"]
    for _ in range(25):
        base = [rng.choice(words) + str(rng.randrange(30)) for _ in range(rng.choice([6, 20, 60, 300]))]
        out.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            out.append("\n".join([" ".join(copy[: len(copy) // 2]), " ".join(copy[len(copy) // 2 :])]))
    return out + [out[7], out[7] + "  ", "go " * 3000]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_exact_dedup_keeps_the_longest_and_remembers_batches(spark, texts):
    index = exact_dedup.DigestIndex(spark, "digests_under_test", run_folder(spark, "index"), buckets=4)
    found = {r.id: r for r in index.add(table(spark, texts)).collect()}
    plain = {i: "".join((t or "").split()) for i, t in enumerate(texts)}
    for i, r in found.items():
        same = [j for j in plain if plain[j] == plain[i]]
        assert r.keep_id == min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert (r.group_size, r.kept) == (len(same), r.keep_id == i)
        assert bytes(r.digest) == hashlib.sha256(plain[i].encode()).digest()
    later = spark.createDataFrame([(900, texts[9]), (901, "unseen")], "doc_id bigint, text string")
    assert rows(index.add(later), "id", "kept") == [(900, False), (901, True)]
    assert index.add(later.limit(0)).count() == 0


def near_lines(a, b):
    """Whether word lists are equal or, from five words on, differ in one word or one in ten."""
    most = max(1, max(len(a), len(b)) // 10)
    if a == b or min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > most:
        return a == b
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
        if min(row) > most:
            return False
    return row[-1] <= most


def test_lines_near_an_earlier_line_go(spark, texts):
    long = [f"w{i}" for i in range(133)]
    docs = texts + [" ".join(long), " ".join(long[:79] + long[80:]), " ".join(long[:40] + ["x"] + long[40:])]
    seen, want = [], []

    for i, text in enumerate(docs):
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip(" ") or not any(near_lines(line.split(" "), s.split(" ")) for s in seen):
                kept.append(line)
            seen += [line] if line.strip(" ") else []
        want.append((i, None if text is None else "\n".join(kept)))
    assert rows(line_dedup.remove_repeated_lines(table(spark, docs)), "doc_id", "text") == sorted(want, key=repr)


def test_long_lines_may_differ_in_one_word_of_ten(spark):
    rng = random.Random(3)
    lines = []
    for size in [17, 18, 19, 20, 27, 29, 30, 45, 81, 100, 133]:
        base = [f"w{rng.randrange(60)}" for _ in range(size)]
        lines.append(base)
        for changes in [1, 2, size // 10, size // 10, size // 10 + 1, size // 10 + 2]:
            copy = list(base)
            for k in range(changes):
                at = (k + 1) * len(copy) // (changes + 1)
                copy[at : at + rng.randrange(2)] = [f"x{rng.randrange(999)}"] * rng.randrange(2)
            lines.append(copy)
    rng.shuffle(lines)
    want = [(i, "" if any(near_lines(a, b) for b in lines[:i]) else " ".join(a)) for i, a in enumerate(lines)]
    found = line_dedup.remove_repeated_lines(table(spark, [" ".join(a) for a in lines]))
    assert rows(found, "doc_id", "text") == sorted(want, key=repr)


def test_near_duplicate_groups_equal_pairwise_comparison(spark, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(table(spark, texts), length=3, percent=80)
    assert rows(found, "id", "n_shingles", "component") == sorted(((i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))), key=repr)


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(50, 60)] + [(70, 70)]
    found = dict(rows(components(spark.createDataFrame(links, "a bigint, b bigint")), "node", "component"))
    assert found == {**{i: 10 for i in range(10, 41)}, 5: 5, **{i: 5 for i in range(50, 60)}, 70: 70}


def test_repeated_bytes_go_and_nothing_else(spark, texts):
    length = 60
    raw = [(t or "").encode() for t in texts]
    starts = {}
    for i, b in enumerate(raw):
        for s in range(len(b) - length + 1):
            starts.setdefault(b[s : s + length], []).append((i, s))
    gone = [set() for _ in raw]
    for places in starts.values():
        for i, s in places if len(places) > 1 else ():
            gone[i].update(range(s, s + length))
    want = [(i, len(b), len(g), bytes(c for k, c in enumerate(b) if k not in g)) for i, (b, g) in enumerate(zip(raw, gone))]
    found = repeated_passages.remove_repeated_passages(table(spark, texts), length=length)
    assert sorted((r.id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found.collect()) == want


def test_repeated_passages_leave_no_files_but_the_spans(spark, texts):
    root = checkpoint_root(spark)
    before = set(os.listdir(root))
    repeated_passages.repeated_spans(table(spark, texts).selectExpr("doc_id id", "text"), length=60)
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before} == {"repeated-spans"}


def test_benchmark_passages_are_found_word_for_word(spark, texts):
    items = [("b1", texts[12]), ("b2", "changed"), ("b3", None), (None, texts[20]), ("b4", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontaminate.find_items(table(spark, texts), benchmark, length=5).collect()}
    for i, text in enumerate(texts):
        doc, hit, ids = decontaminate.words(text), set(), set()
        for item_id, item in items:
            item = decontaminate.words(item)
            n = min(5, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(doc) - n + 1):
                if tuple(doc[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    ids.add(item_id)
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(doc), len(hit), sorted(ids - {None}))


def test_mix_meets_its_targets_and_repeats_itself(spark, texts):
    docs = table(spark, texts * 12).withColumnRenamed("size", "target")
    first, again = (rows(mixing.mix(docs, [5, 2, 1]), "id", "source", "size", "source_size", "target", "taken") for _ in range(2))
    assert first == again and len(first) == len(texts) * 12
    for source in ("a", "b", None):
        mine = [r for r in first if r[1] == source]
        assert sum(r[2] for r in mine) == mine[0][3] and all(r[5] <= 2 * r[2] for r in mine)
        assert abs(sum(r[5] for r in mine) - mine[0][4]) <= 0.02 * mine[0][4]
    assert sum({r[1]: r[4] for r in first}.values()) == pytest.approx(1.5 * sum(r[2] for r in first))


def test_documents_with_higher_odds_are_taken_more_often(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'a few words' as text", "if(id % 3 = 0, 'a', 'b') as source", "if(id % 2 = 0, 4, 1) as odds")
    mixed = mixing.mix(docs, [1, 1], share=0.5, preference=F.col("odds")).where("source = 'b'")
    taken = {r.even: r.n for r in mixed.groupBy((F.col("id") % 2 == 0).alias("even")).agg(F.sum("copies").alias("n")).collect()}
    # 1,500 of 4,000 are taken: with odds p / (1 - p) four times as high, some 1,060 and 440.
    assert taken[True] + taken[False] == pytest.approx(1500, abs=2)
    assert taken[True] == pytest.approx(1060, abs=80)


def test_letters_decide_the_odds_of_a_text(spark):
    texts = spark.createDataFrame([("ab c",), ("a1;2",), ("été ?",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.select(mixing.letter_share(F.col("text"))).collect()] == [1.0, 0.25, 0.8, None, None]


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up for this test.
    text = "card 4111 1111 1111 1111, born 1984-02-29, ip 10.0.0.7, call (415) 555-0132, ssn 123-45-6789, a.b9@example.org"
    invalid = "card 4111 1111 1111 1112, born 1984-02-30, ip 10.0.0.700, ssn 666-45-6789"
    docs = spark.createDataFrame([(0, text), (1, text + "!"), (2, invalid), (3, None), (4, "")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = found[0].text
    assert found[0].replaced == 6 and found[1].text == new + "!"
    assert (found[2].text, found[2].replaced, found[3].text, found[4].text) == (invalid, 0, None, "")
    assert len(new) == len(text) or "ip" in new
    digits = [int(c) for c in new[5:24] if c != " "]
    assert sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)) % 10 == 0
    assert datetime.date.fromisoformat(new.split("born ")[1][:10])
    assert pseudonyms.pseudonymise(docs, "other").first().text != new


def test_cards_are_found_next_to_other_numbers(spark):
    # All values are made up for this test.
    card, bare, amex = "4111 1111 1111 1111", "4111111111111111", "3782 822463 10005"
    near = ["{} 12/27", "{} 123", "{}-123", "{} 1234", "12 {}", "2027 {}", "{} 2027-12-31", "{} (415) 555-0132", "{} 415 555 0132", "{} {}", "({})", "{}."]
    texts = [form.replace("{}", c) for c in (card, bare, amex) for form in ["{}", *near]] + ["41111 11111 11111 1 12/27", "id 4111 1111 1111 1112 12/27"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    for at, c in enumerate((card, bare, amex)):
        first, *others = found[at * 13 : at * 13 + 13]
        assert first != c and re.sub(r"\d", "0", first) == re.sub(r"\d", "0", c)
        for form, new in zip(near, others):
            assert c not in new and first in new and "555" not in new[-9:], (form, new)
    assert found[-2].endswith(" 12/27") and found[-2].replace(" ", "")[:16] == found[13]
    assert found[-1] == texts[-1]


def test_phone_numbers_of_any_area_code_are_replaced(spark):
    # All numbers are made up for this test.
    numbers = ["+1 (017) 555-7713", "(000) 555-0132", "415-055-0132", "1 199 100 0000", "(999) 999-9999"]
    docs = spark.createDataFrame(list(enumerate(numbers)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    for i, number in enumerate(numbers):
        assert found[i].replaced == 1 and found[i].text[-8:] != number[-8:]
        assert re.sub(r"\d", "0", found[i].text) == re.sub(r"\d", "0", number)
    assert found[0].text.startswith("+1 (") and found[3].text.startswith("1 ")


def test_permutation_reaches_every_value_once(spark):
    found = spark.range(35).selectExpr(f"{pseudonyms.permuted('id', 5, 7, 'k')} as n").collect()
    assert sorted(r.n for r in found) == list(range(35))


def test_line_dedup_in_parts_finds_the_same_and_leaves_few_files(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PART", 500)
    monkeypatch.setattr(line_dedup, "MOST_PARTS", 3)
    rng = random.Random(5)
    base = [rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(30)]
    lines = []
    for _ in range(60):
        line = list(base)
        for at in rng.sample(range(30), rng.randint(1, 4)):
            line[at] = f"w{rng.randrange(1000)}"
        lines.append(line)
    want = [(i, "" if any(near_lines(a, b) for b in lines[:i]) else " ".join(a)) for i, a in enumerate(lines)]
    root = checkpoint_root(spark)
    before = set(os.listdir(root))
    found = line_dedup.remove_repeated_lines(table(spark, [" ".join(a) for a in lines]))
    assert rows(found, "doc_id", "text") == sorted(want, key=repr)
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before}
    assert left == {"kept-lines", "near-lines"}


def test_a_column_called_doc_survives_line_dedup(spark):
    docs = spark.createDataFrame([(1, "same line", "x"), (2, "same line\nother", None)], "doc_id bigint, text string, doc string")
    assert rows(line_dedup.remove_repeated_lines(docs), "doc_id", "text", "doc") == [(1, "same line", "x"), (2, "other", None)]


def test_pseudonyms_of_a_job_follow_the_key_in_the_settings(spark):
    root = run_folder(spark, "pseudonym-job")
    # an invented phone number
    spark.createDataFrame([(1, "call +1 (212) 555-0123", "en", "s")], "doc_id bigint, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")

    def made():
        return jobs.pseudonymise_documents(spark, root).first().text

    assert made() != made()
    spark.conf.set("spark.periodix.pseudonymKey", "one")
    try:
        assert made() == made() != "call +1 (212) 555-0123"
    finally:
        spark.conf.unset("spark.periodix.pseudonymKey")


def variants(n, words, changes, seed):
    """Texts made up for the test: one text in ``n`` forms, each with other words in ``changes`` places."""
    draw = random.Random(seed)
    base = [f"w{i}" for i in range(words)]
    return [" ".join(f"v{k}x{i}" if i in places else w for i, w in enumerate(base)) for k in range(n) for places in [draw.sample(range(words), changes)]]


def count_rows(monkeypatch, module, name):
    """Rows of the tables that ``module`` stores as ``name``, as they are written."""
    counts, write = [], module.stored

    def stored(df, called):
        table = write(df, called)
        if called == name:
            counts.append(table.count())
        return table

    monkeypatch.setattr(module, "stored", stored)
    return counts


def test_variants_of_a_line_beyond_the_bound_are_hardly_compared(spark, monkeypatch):
    lines = variants(60, words=80, changes=8, seed=1)
    counts = count_rows(monkeypatch, line_dedup, "line-pairs")
    found = line_dedup.remove_repeated_lines(table(spark, lines))
    assert found.where("n_removed > 0").count() == 0
    assert sum(counts) < 60


def test_variants_of_a_text_below_the_threshold_are_hardly_paired(spark, monkeypatch):
    texts = variants(60, words=160, changes=4, seed=2)
    pairs, similar = [], near_duplicates._similar

    def counted(of, sets, percent):
        pairs.append(of.count())
        return similar(of, sets, percent)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    found = near_duplicates.near_duplicate_groups(table(spark, texts), length=3, percent=90)
    assert found.where("component != id").count() == 0
    assert sum(pairs) < 240
