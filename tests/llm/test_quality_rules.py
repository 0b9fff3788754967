import random
import re
from collections import Counter

import pytest

from reqsieve.llm import queries, queries_sql
from reqsieve.llm.quality_rules import COUNT_COLUMNS, Rule, apply_quality_rules
from tests.llm.support import (
    create_df,
    edge_case_documents,
    add_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support.tables import assert_rows_equal, collect_records


def brute_force(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_covered_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_covered_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_covered_words,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "\r\n", "\x0b", "\xa0", "#😀 "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(300)
    ]
    rows += [(-n, "w " * n) for n in (7, 8, 9)] + [
        (-1, "p q r " * 20_000),
        *edge_case_documents(),
    ]
    docs = add_clashing_columns(create_df(spark, rows), "n_words")
    result = check_and_drop_clashing_columns(apply_quality_rules(docs)).select(
        ["doc_id", *COUNT_COLUMNS, "base_failed"]
    )
    assert_rows_equal(result, [(doc_id, *brute_force(text)) for doc_id, text in rows])
    assert apply_quality_rules(docs.limit(0)).isEmpty()


def test_each_rule_flags_only_its_own_violation(spark):
    def generate_lines(template: str, n: int = 20) -> str:
        return "\n".join(template.format(index) for index in range(n))

    cases = {
        generate_lines("the item{0} of list{0} is"): [],
        generate_lines("the item{0} of list{0} is") + "#" * 10: [],
        generate_lines("the item{0} of list{0} is") + "#" * 11: ["symbols_per_word"],
        generate_lines("a {0} to"): ["mean_word_length"],
        generate_lines("item{0} list{0} shop"): ["stop_word_share"],
        generate_lines("item{0} list{0}"): ["stop_word_share"],
        generate_lines("item{0} list{0}", 12) + " the": [],
        generate_lines("the item{0} item{0}"): ["stutter_share"],
        generate_lines("the item{0} list{0}\nback\nnext"): ["dup_line_share"],
        generate_lines("- the items{0}"): ["bullet_line_share"],
        generate_lines("the item{0} is..."): ["ellipsis_line_share"],
    }
    result = collect_records(
        apply_quality_rules(create_df(spark, list(enumerate(cases))))
    )
    assert {row.text: row.failed_rules for row in result} == cases
    assert all(row.kept == (not row.failed_rules) for row in result)


def test_applies_and_validates_custom_rules(spark):
    docs = create_df(
        spark, [(n, " ".join(map(str, range(n)))) for n in (19, 20, 30, 31)]
    )
    result = apply_quality_rules(docs, [Rule("n_words", at_most=30)])
    assert [row.doc_id for row in collect_records(result) if row.kept] == [20, 30]
    assert [row.kept for row in collect_records(apply_quality_rules(docs, []))] == [
        False,
        True,
        True,
        True,
    ]
    with pytest.raises(ValueError, match="unknown measures"):
        apply_quality_rules(docs, [Rule("charm", at_least=1)])


def test_filter_plan_has_no_python_udf_shuffle_or_repeated_evaluation(spark, sample):
    filtered_df = apply_quality_rules(
        queries.read_table(spark, sample.dir, "documents")
    ).where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("regexp_replace") == 1
    )


def test_job_matches_reference_sql(spark, sample):
    assert_rows_equal(
        queries.quality_rules(spark, sample.dir),
        sample.query(queries_sql.QUALITY_VERDICTS),
    )
