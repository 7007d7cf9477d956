"""Tests for grammar-based toxicity scoring and model training. All abusive text is synthetic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import frame
from wardhouse.llm import abuse_grammar
from wardhouse.llm.abuse_grammar import TokenKind
from wardhouse.llm.toxicity import ToxicityModel, train_toxicity_model

GRAMMAR = abuse_grammar.build_abuse_grammar()
LABEL_SCHEMA = "doc_id bigint, label int"
SENTENCES = st.lists(st.sampled_from(TokenKind), max_size=25)


def scores(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return dict(docs.select("text", model.score()).collect())


def test_score_depends_on_clause_context(spark):
    toxic = [
        "You are trash.",
        "What an IDIOT!",
        "I will hurt you",
        "Ich werde dich umbringen.",
        "That is not funny, idiot.",
        "She said hello.\nYou’re pathetic",
        f"{generate_text(1, 50_000)}. You moron.",
    ]
    non_toxic = [
        "Take out the trash.",
        "You are not an idiot.",
        "I will never hurt you.",
        "This will kill the process.",
        "They said that you are an idiot.",
        'The word "idiot" comes from Greek.',
        "Thank you. Trash is collected on Mondays.",
        *[text for _, text in make_edge_case_rows()],
    ]
    text_scores = scores(spark, ToxicityModel(), toxic + non_toxic)
    assert [text for text, score in text_scores.items() if score >= 0.5] == toxic
    assert (
        text_scores[None] == text_scores[""] == text_scores["Take out the trash."] == 0
    )


def test_matched_clauses_are_listed_with_their_weights(spark):
    docs = documents(spark, [(1, "Hello. You utter idiot! Empty the trash. No idiot")])
    (clauses,) = docs.select(ToxicityModel().clauses()).first()
    assert dict(clauses) == pytest.approx(
        {"you utter idiot !": 1.5, "no idiot .": 0.16}
    )


@settings(deadline=None)
@given(SENTENCES)
def test_composed_transducer_matches_applying_rules_sequentially(kinds):
    transducers = [
        ((0, False, False), abuse_grammar._threat_rule),
        (0, abuse_grammar._target_rule),
        (False, abuse_grammar._insult_rule),
        (0, abuse_grammar._negation_rule),
        ((False, False), abuse_grammar._reported_speech_rule),
    ]
    weighted_tokens = [(kind, 1.0) for kind in kinds]
    for state, rule in transducers:
        for i, (kind, weight) in enumerate(weighted_tokens):
            state, output_kind, factor = rule(state, kind)
            weighted_tokens[i] = output_kind, weight * factor
    assert all(
        map(
            math.isclose,
            GRAMMAR.weights(kinds),
            [weight for _, weight in weighted_tokens],
        )
    )


def test_stop_token_resets_grammar_to_initial_state():
    assert {arcs[TokenKind.STOP][0] for arcs in GRAMMAR.arcs} == {0}


def test_training_learns_new_stems_and_downweights_non_toxic_words(spark):
    def make_sample_text(doc_id):
        insult = f" Zorbl{'aeiou'[doc_id % 5]}{doc_id}" if doc_id % 4 == 0 else ""
        return f"{generate_text(doc_id, 30)}. Pond scum.{insult}"

    docs = documents(
        spark, [(n, make_sample_text(n)) for n in range(120)] + make_edge_case_rows()
    )
    edge_case_labels = [
        (9001, 1),
        (9002, 0),
        (9005, 0),
        (9007, 0),
        (9007, 0),
        (None, 1),
        (9004, None),
    ]
    labels = frame(
        spark,
        LABEL_SCHEMA,
        [(n, int(n % 4 == 0)) for n in range(120)] + edge_case_labels,
    )
    held_out = [make_sample_text(doc_id) for doc_id in range(1_000, 1_040)]
    text_scores = scores(spark, train_toxicity_model(docs, labels), held_out)
    assert [text for text in held_out if text_scores[text] >= 0.5] == held_out[::4]


def test_repeated_sentence_counts_once_per_document(spark):
    texts = ["You are no idiot.", "You are no idiot. " * 50]
    single_score, repeated_score = scores(spark, ToxicityModel(), texts).values()
    assert 0 < single_score == repeated_score < 0.5


def test_stem_shared_with_non_toxic_texts_counts_only_above_base_rate(spark):
    def make_sample_text(doc_id):
        stem_count = [4, 1, 0, 0, 0, 0][doc_id % 6]
        stem_variants = [f"Grux{suffix}{doc_id % 50}" for suffix in "aeio"[:stem_count]]
        return ". ".join(
            [
                generate_text(doc_id, 60),
                *stem_variants,
                "Worthless" * (doc_id % 12 == 0),
            ]
        )

    docs = documents(spark, [(n, make_sample_text(n)) for n in range(240)])
    labels = frame(spark, LABEL_SCHEMA, [(n, int(n % 6 == 0)) for n in range(240)])
    model = train_toxicity_model(docs, labels)
    long_text = "\n".join(
        make_sample_text(doc_id) for doc_id in range(1_000, 1_600) if doc_id % 6
    )
    toxic = ["Gruxul. Gruxen. Gruxy. Gruxish.", "Worthless", f"{long_text} You moron."]
    non_toxic = ["Gruxul.", "A worthy cause, worthily worth it.", long_text]
    text_scores = scores(spark, model, toxic + non_toxic)
    assert [text_scores[text] >= 0.5 for text in toxic + non_toxic] == [True] * 3 + [
        False
    ] * 3
    assert train_toxicity_model(docs.repartition(5), labels) == model


def test_empty_training_set_returns_default_model(spark):
    empty_df = documents(spark, [])
    assert (
        train_toxicity_model(empty_df, frame(spark, LABEL_SCHEMA, []))
        == ToxicityModel()
    )
    assert not empty_df.select(ToxicityModel().score()).collect()
