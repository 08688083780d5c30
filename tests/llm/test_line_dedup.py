from collections import defaultdict

import pytest

from salesmill.llm.line_dedup import drop_common_lines
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, make_documents, words


def reference_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line)
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "salted"])
def test_edge_case_rows_match_brute_force(spark, rng, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    common_lines = [" ".join(words(rng, 3)) for _ in range(40)] + ["", "É", "é", " "]
    formatters = [str, str.upper, lambda line: f"\t {line}\r"]
    texts = [
        "\n".join(rng.choice(formatters)(rng.choice(common_lines)) for _ in range(3))
        for _ in range(60)
    ]
    long_text = "\n".join(f"{i}\nmenu" for i in range(50_000))
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS * 3, long_text, "Menu", "menu\nbody\n"]),
        *[(-1, "same id"), (None, "no id")] * 4,
    ]
    result = drop_common_lines(make_documents(spark, rows), min_documents=3).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert sorted(to_sorted_tuples(result), key=repr) == sorted(
        reference_line_dedup(rows, 3), key=repr
    )


def test_dropping_a_line_requires_ten_distinct_documents(spark):
    texts = ["ten\nnine\nnine"] * 9 + ["ten"]
    assert to_sorted_tuples(
        drop_common_lines(make_documents(spark, texts)).select("text").distinct()
    ) == [("",), ("nine\nnine",)]
