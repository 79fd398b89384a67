"""Document operators against brute force on small tables; texts and identifiers are made up for the test."""

import random

from pyspark.sql import functions as F

from blotter.llm import language, outliers, private_data, simhash
from blotter.operators.components import components

DOCS = "doc_id bigint, text string, lang string, source string, bits string, kept string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", None) for r in rows], DOCS)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(9)] + [(7, 7), (30, 30)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 109)}}


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1, 1 << 63}
    while len(prints) < 300:
        base = rng.choice(sorted(prints))
        prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "bits bigint")
    for most in (0, 1, 3, 4):
        want = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most}
        assert {frozenset((r.a, r.b)) for r in simhash.close_pairs(df, most).collect()} == want


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, "en", "a"), (3, long + " end", "en", "b"), (3, long + " end", "en", "b"), (None, long, None, None),
            (9, None, "en", "a"), (8, " \n", "en", "a"), (1, "something else", "de", "a")]
    kept = simhash.one_per_group(table(spark, rows))
    assert kept.columns == DOCS.replace(" bigint", "").replace(" string", "").split(", ")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 8]
    assert simhash.one_per_group(table(spark, rows).limit(0)).count() == 0


LANGUAGES = {"en": "the of and that with this from which their would there", "de": "der die und nicht mit eine sich auch werden über nach"}


def sentences(lang, n, rng):
    return " ".join(rng.choice(LANGUAGES[lang].split()) for _ in range(n))


def test_language_by_compression(spark):
    rng = random.Random(1)
    learn = table(spark, [(i, sentences(lang, 60, rng), lang, None) for i in range(40) for lang in LANGUAGES] + [(None, None, "en", None), (1, "x", None, None)])
    dictionaries = language.language_dictionaries(learn)
    assert list(dictionaries) == ["de", "en"]
    ask = [(1, sentences("en", 40, rng), None, None), (2, sentences("de", 9000, rng), None, None), (3, None, None, None), (4, "12 !?", None, None)]
    found = {r.doc_id: r.found for r in table(spark, ask).select("doc_id", language.identify(F.col("text"), dictionaries).alias("found")).collect()}
    assert [found[i].lang for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert [found[i].accepted for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert all(0 <= f.score <= 1 for f in found.values())
    assert language.language_dictionaries(learn.limit(0)) == {} and language.classifier({})("text")[0] == "und"


def test_copies_of_a_text_teach_a_language_once(spark):
    rng = random.Random(4)
    learn = table(spark, [(i, sentences("en", 20, rng), "en", None) for i in range(20)])
    first = learn.orderBy(F.xxhash64("text")).limit(1)
    copied = learn.union(first.crossJoin(spark.range(500)).drop("id"))
    assert language.language_dictionaries(copied, sample_texts=20) == language.language_dictionaries(learn, sample_texts=20)


def test_measures_count_windows_lines_and_signs():
    measure = outliers.measurer()
    assert measure("a b c\na b c\n \nx #é\u00a0|") == (8, 11, 2, 1, 6, 0, 0)
    assert measure(None) == measure("") == (0,) * 7
    assert measure("x " * 5)[4] == 5


def prose(n, rng):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n)).capitalize()


def test_outliers_of_a_group_are_rejected_and_ordinary_texts_stay(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng.randint(60, 400), rng), "en", None) for i in range(150)]
    rows += [(1000 + i, prose(100, rng).replace(" ", "### "), "en", None) for i in range(10)] + [(2000, "short", "en", "b"), (2001, None, None, None)]
    kept = outliers.good_documents(table(spark, rows))
    assert kept.columns == table(spark, rows[:1]).columns
    # The texts are measured before the estimates, not again for the verdict.
    assert "ArrowEvalPython" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) == list(range(150))
    assert outliers.good_documents(table(spark, rows).limit(0)).count() == 0


def test_a_small_source_of_unusual_style_stays_and_single_odd_texts_go(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng.randint(60, 400), rng), "en", "news" if i < 150 else "mail") for i in range(240)]
    rows += [(1000 + i, prose(rng.randint(60, 400), rng).replace(" ", " <$ "), "en", "code") for i in range(30)]
    odd = [(2000, prose(100, rng).replace(" ", "### "), "en", "mail"), (2001, prose(100, rng).replace(" ", "### "), "en", "alone")]
    kept = {r.doc_id for r in outliers.good_documents(table(spark, rows + odd)).collect()}
    assert kept == {r[0] for r in rows}


def test_well_formed_identifiers_and_their_limits():
    text = "a@b.c_d@e.f 1.2.3.4.5 256.1.1.1; 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999"
    assert [(private_data.KINDS[k], text[s:e]) for s, k, e in private_data.well_formed(text)] == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert private_data.well_formed("9" * 100_000 + "a" * 100_000) == []


def test_contexts_of_seeds_reveal_other_identifiers(spark):
    rows = [(i, f"Please call +1 (555) 010-{1000 + i} or write. The code 5550{i:04d} is a part number.", None, None) for i in range(20)]
    rows += [(100, "Please call 555 010 7777 today.", None, None), (101, None, None, None), (102, "", None, None)]
    docs = table(spark, rows)
    patterns = private_data.learn_patterns(docs)
    assert [(p.kind, p.context) for p in patterns.collect()] == [("phone", "call")]
    texts = {r.doc_id: r.text for r in private_data.redact(docs, patterns).collect()}
    assert texts[100] == "Please call [PHONE] today." and texts[101] is None and texts[102] == ""
    assert texts[3] == "Please call [PHONE] or write. The code 55500003 is a part number."
    assert private_data.learn_patterns(docs.limit(0)).count() == 0


def test_labels_joined_to_seeds_reveal_other_identifiers(spark):
    rows = [(i, f"Office tel:+1 (555) 010-{1000 + i} for caller {i}.", None, None) for i in range(20)]
    docs = table(spark, [*rows, (100, "Office tel:555 010 7777 today.", None, None)])
    patterns = private_data.learn_patterns(docs)
    assert [(p.kind, p.context) for p in patterns.collect()] == [("phone", "tel:")]
    texts = {r.doc_id: r.text for r in private_data.redact(docs, patterns).collect()}
    assert texts[100] == "Office tel:[PHONE] today."


def test_labels_of_any_length_reveal_identifiers(spark):
    label = "internal-directory-service-emergency-contact-line-number"
    rows = [(i, f"Office {label}=+1 (555) 010-{1000 + i} or {label}\n +1 (555) 010-{3000 + i}", None, None) for i in range(20)]
    rows += [(50 + i, f"other-{label[9:]} is {i}", None, None) for i in range(40)]
    docs = table(spark, [*rows, (100, f"{label}=555 010 7777 or {label}:\t555 010 8888 or {label}  555 010 9999", None, None)])
    patterns = private_data.learn_patterns(docs)
    assert {p.context for p in patterns.collect()} == {label, f"{label}="}
    texts = {r.doc_id: r.text for r in private_data.redact(docs, patterns).collect()}
    assert texts[100] == f"{label}=[PHONE] or {label}:\t555 010 8888 or {label}  [PHONE]"


def test_contexts_found_before_mentions_are_counted_as_uses(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice(["a", "Bc", "é", "=", ":", "(", " ", "\n", "\t ", "12", "+1 555 010 2000", "10.0.0.1", "x@y.z", "long" * 12, "🙂"])
                     for _ in range(rng.randint(1, 60))) for _ in range(300)] + ["5550101234," * 3000, "x" * 100_000 + "=5550101234"]
    rows = table(spark, [(i, t, None, None) for i, t in enumerate(texts)]).select(
        private_data.mentions(F.col("text"))["found"]["context"].alias("found"), private_data._labels(F.col("text")).alias("uses")).collect()
    found = [c for r in rows for c in r.found if c]
    assert len(found) > 1000 and all(set(r.found) - {""} <= set(r.uses) for r in rows)


def test_columns_named_like_results_are_replaced(spark):
    docs = table(spark, [(1, "x@y.z", None, None)]).withColumns({c: F.lit("clash") for c in ("spans", "document", "component_id", "kind", "x", "scale")})
    found = private_data.find_private_data(docs, private_data.learn_patterns(docs))
    assert sorted(found.columns) == sorted(docs.columns) and [s.kind for s in found.first().spans] == ["email"]
    grouped = simhash.near_duplicates(docs.withColumn("bits", simhash.fingerprint(F.col("text"))))
    assert sorted(grouped.columns) == sorted(docs.columns) and grouped.first().component_id == 1
    measured = docs.select("*", outliers.measures(F.col("text")).alias("m")).select("*", "m.*")
    judged = outliers.judge(measured, outliers.fit_groups(measured, ["lang"]), ["lang"])
    assert set(judged.columns) == {*measured.columns, "base_failed", "distance"}
    assert judged.select("kind", "x", "scale", "kept").first() == ("clash", "clash", "clash", False)


def test_every_pattern_counts_however_many_there_are(spark):
    hosts = [f"host{chr(97 + i // 676)}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}" for i in range(10_001)]
    seeds = " ".join(f"{host} 10.{i // 250}.{i % 250}.{n}" for i, host in enumerate(hosts) for n in range(3))
    patterns = private_data.learn_patterns(table(spark, [(1, seeds, None, None)]))
    assert patterns.count() == len(hosts)


def test_signs_that_are_no_letters_have_no_language():
    classify = language.classifier({"de": b"der die das", "en": b"the and of"})
    assert all(classify(text)[0] == "und" for text in (None, "", "½ ²", "Ⅷ 12 _", "7!")) and classify("é")[0] in ("de", "en")
