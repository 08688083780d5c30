"""PII detection and redaction tests. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re
from collections import Counter

import pytest

from salesmill.llm import queries
from salesmill.llm.sanitisation import DisclosurePolicy, sanitise
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_pii_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_pii_spans_match_reference_regexes(spark, larger_data, sample_texts):
    result = collect_by_doc_id(queries.personal_data(spark, larger_data))
    for doc_id, text in sample_texts.items():
        row, expected = result[doc_id], find_pii_spans(text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in REFERENCE_RULES
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("term")
        ] == formatted_spans
        assert formatted_spans or not row["spans"]
    assert any("term" in row["spans"] for row in result.values())


def test_fuzzed_identifiers_match_reference_regexes(spark, rng):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "  ",
        "+",
        "(",
        "1",
        "255",
        "256",
        "0001",
        "1.2.3",
        "é",
        "\U0001f600",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "+30569309025904",
        "\n",
        "x",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)
    ] + list(EDGE_CASE_TEXTS)
    result = collect_by_doc_id(sanitise(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = result[doc_id]["spans"]
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != "term"
        ] == find_pii_spans(text), text
        redacted, max_end = "", 0
        for span in spans:
            redacted += (
                text[max_end : span["start"]] + span["replacement"]
                if span["start"] >= max_end
                else ""
            )
            max_end = max(max_end, span["end"])
        assert result[doc_id]["text"] == (text and redacted + text[max_end:])


def test_quasi_identifiers_are_generalised_or_removed(spark, no_broadcasts):
    background_texts = [f"write to us in spring about order {i}" for i in range(200)]
    padding = " to" * 30
    pii_texts = [
        "Write to Xaver in Springfield: x@example.org",
        f"X@example.org in springfield, xaver{padding} Xaver",
    ]
    duplicate_text = "Write to Quentin: q@example.org"
    rows = [
        *enumerate(
            [
                *pii_texts,
                duplicate_text,
                duplicate_text,
                "Xaver alone",
                *background_texts,
            ]
        ),
        (None, duplicate_text),
        (2, duplicate_text),
    ]
    result = collect_by_doc_id(
        sanitise(make_documents(spark, rows), DisclosurePolicy(min_texts=2))
    )
    assert result[0]["text"] == "Write to [REMOVED] in Spr*: [EMAIL]"
    assert result[1]["text"] == f"[EMAIL] in spr*, [REMOVED]{padding} [REMOVED]"
    assert (
        result[2]["text"]
        == result[3]["text"]
        == result[None]["text"]
        == "Write to Quentin: [EMAIL]"
    )
    assert [result[doc_id]["text"] for doc_id in range(4, 205)] == [
        "Xaver alone",
        *background_texts,
    ]


def test_quasi_identifier_is_redacted_at_any_distance_from_entity_mention(
    spark, no_broadcasts
):
    padding = " to" * 25
    adjacent_mentions = [f"Xaver x@example.org{'!' * i}" for i in range(10)]
    texts = [
        f"Xaver{padding} x@example.org",
        f"Xaver{padding} y@example.org",
        *adjacent_mentions,
        *["write to us"] * 200,
    ]
    result = collect_by_doc_id(sanitise(make_documents(spark, texts)))
    assert result[0]["text"] == f"[REMOVED]{padding} [EMAIL]"
    assert result[1]["text"] == f"Xaver{padding} [EMAIL]"


def test_terms_cooccur_with_every_entity_in_their_document(spark):
    padding = " to" * 50
    pii_texts = [f"Quentin{padding} q@example.org{'!' * i}" for i in range(3)]
    texts = [
        *pii_texts,
        "Xaver: a@x.example, b@y.example",
        *["write to a@x.example"] * 200,
    ]
    result = collect_by_doc_id(sanitise(make_documents(spark, texts)))
    assert result[0]["text"] == f"[REMOVED]{padding} [EMAIL]"
    assert result[3]["text"] == "[REMOVED]: [EMAIL], [EMAIL]"


@pytest.mark.parametrize("min_texts", [1, 2])
def test_redacted_terms_match_brute_force_pmi(spark, rng, no_broadcasts, min_texts):
    def generate_text() -> str:
        person_ids = rng.sample(range(25), rng.choice([0, 0, 0, 1, 2]))
        names = [
            f"n{person_id:02}name{rng.randrange(3)}"
            for person_id in [*person_ids, rng.randrange(25)]
        ]
        body = [f"word{int(rng.paretovariate(0.6))}" for _ in range(45)]
        return " ".join(
            [
                *names,
                *body,
                *(
                    f"u{person_id}@{host}.example"
                    for person_id in person_ids
                    for host in "ab"
                ),
            ]
        )

    def extract_term_forms(text: str) -> set[str]:
        return {
            form for term in re.findall(r"\w+", text) for form in (term, f"{term[:3]}*")
        }

    def find_quasi_identifiers(email: str) -> set[str]:
        matching_texts = [text for _, text in rows if email in text.split()]
        cooccurrences, distinct_text_counts = (
            Counter(form for text in texts for form in extract_term_forms(text))
            for texts in (matching_texts, set(matching_texts))
        )
        information_content = math.log(len(rows) / len(matching_texts))
        pmi_scores = {
            form: information_content + math.log(count / doc_frequencies[form])
            for form, count in cooccurrences.items()
        }
        return {
            form
            for form, score in pmi_scores.items()
            if score > 0.8 * information_content
            and distinct_text_counts[form] >= min_texts
        }

    def redact_word(word: str, quasi_identifiers: set[str]) -> str:
        if word not in quasi_identifiers:
            return "[EMAIL]" if "@" in word else word
        return "[REMOVED]" if f"{word[:3]}*" in quasi_identifiers else f"{word[:3]}*"

    rows = [(doc_id, generate_text()) for doc_id in range(300)]
    rows += [*rows[:20], *((doc_id + 300, text) for doc_id, text in rows[10:40])]
    doc_frequencies = Counter(
        form for _, text in rows for form in extract_term_forms(text)
    )
    result = collect_by_doc_id(
        sanitise(make_documents(spark, rows), DisclosurePolicy(min_texts=min_texts))
    )
    for doc_id, text in rows:
        quasi_identifiers = {
            form
            for word in text.split()
            if "@" in word
            for form in find_quasi_identifiers(word)
        }
        assert result[doc_id]["text"] == " ".join(
            redact_word(word, quasi_identifiers) for word in text.split()
        )


def test_protected_phrases_and_their_quasi_identifiers_are_redacted(spark):
    background_texts = [
        f"they have a fever and take tea and rest {i}" for i in range(200)
    ]
    sensitive_texts = [
        "They have Marsh\n Fever and take zorbitol",
        "marsh fever: zorbitol and rest",
    ]
    sensitive_texts += ["Have É+ (B), x@example.org"]
    safe_texts = ["marsh feverish, saltmarsh fever", None, *background_texts]
    policy = DisclosurePolicy(protected_phrases=("marsh fever", "é+", "é+ (b)", " "))
    result = collect_by_doc_id(
        sanitise(make_documents(spark, [*sensitive_texts, *safe_texts]), policy)
    )
    assert [result[doc_id]["text"] for doc_id in range(len(result))] == [
        "They have [PROTECTED] and take [REMOVED]",
        "[PROTECTED]: [REMOVED] and rest",
        "Have [PROTECTED], [EMAIL]",
        *safe_texts,
    ]


def test_long_texts_avoid_quadratic_runtime_and_stack_overflow(spark):
    contacts = "".join(
        f"né{number} u{number}@example.org, " for number in range(20_000)
    )
    texts = [
        "7" * 500_000 + " @",
        "1 " * 300_000,
        "a@" + "b." * 200_000 + "c",
        contacts,
        contacts + "!",
    ]
    result = collect_by_doc_id(sanitise(make_documents(spark, texts)))
    assert [result[doc_id]["text"] for doc_id in range(3)] == [*texts[:2], "[EMAIL]"]
    assert result[3]["text"] == "[REMOVED] [EMAIL], " * 20_000
