"""Toxicity scoring accounts for a word's context in its clause and learns new insults from labels.

All abusive text here is synthetic test data.
"""

import zlib
from random import Random

import pyarrow as pa

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    add_dirty_data,
    words,
)
from tillroll.llm import queries
from tillroll.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillroll.llm.toxicity_grammar import GRAMMAR, Symbol, compose

HOSTILE = {
    "Good morning. You are an IDIOT!": "you are an idiot",
    "I'll kill you": "i'll kill you",
    "That is not so, you stupid clown.": "you stupid clown",
    "He said hello. You moron.": "you moron",
    "“Fine,” I thought. You’re pathetic": "you’re pathetic",
    'An open " ends with its line\nyou worthless loser': "you worthless loser",
    EDGE_CASE_TEXTS[-1] + ". We are going to hurt you.": "we are going to hurt you",
    "Enough, just go kill yourself.": "just go kill yourself",
    "You should kill yourself": "you should kill yourself",
    "I will find you and kill you": "i will find you and kill you",
    "I told you I will hurt you": "i told you i will hurt you",
    "You are not only stupid": "you are not only stupid",
    "You are nothing but an idiot": "you are nothing but an idiot",
}
HARMLESS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "I won't hurt you.",
    "She said you are an idiot.",
    'The note read "I will kill you".',
    "This will kill the process, and you can start again.",
    "Take out the trash.",
    "He took out the trash.",
    "It will burn your skin.",
    "Beat them until they are stiff.",
    "Kill processes you do not need.",
    "Please do not kill yourself.",
    "I don't think you are an idiot.",
    "I never called you stupid.",
    *EDGE_CASE_TEXTS.values(),
]


def test_default_model_distinguishes_abuse_from_negation_and_reported_speech(spark):
    docs = add_dirty_data(make_documents_df(spark, enumerate([*HOSTILE, *HARMLESS])))
    scored = score_toxicity(docs).orderBy("doc_id").collect()
    assert [row.score >= 0.3 for row in scored] == [True] * len(HOSTILE) + [
        False
    ] * len(HARMLESS)
    assert [row.worst_clause for row in scored[: len(HOSTILE)]] == [*HOSTILE.values()]
    assert all(0 < row.score <= 1 for row in scored)


def test_composed_transducer_matches_sequential_application():
    symbols = Random(0).choices(list(Symbol)[: Symbol.LINE_END + 1], k=5000)
    tape = list(symbols)
    expected = [1.0] * len(symbols)
    for transducer in GRAMMAR:
        state = 0
        for i, symbol in enumerate(tape):
            state, tape[i], weight = transducer(state, symbol)
            expected[i] *= weight

    (next_states, weights), state, actual = compose(*GRAMMAR), 0, []
    for symbol in symbols:
        actual.append(weights[state, symbol])
        state = next_states[state, symbol]
    assert actual == expected
    assert not next_states[:, Symbol.LINE_END].any()


def test_learns_new_insults_without_using_held_out_labels(spark, data_folder):
    def make_text(n: int) -> str:
        # Half of the toxic texts are near-duplicates, and the lexicon insult "fool" is benign here.
        tokens = words(n if n % 10 else 0, 60) + ["fool", "fool"] * (n % 3 == 0)
        tokens += [f"grump{suffix}" for suffix in words(-n, 3)] * (n % 5 == 0)
        Random(n).shuffle(tokens)
        return " ".join(tokens)

    ids = range(400)
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in ids]
    noisy_labels = [
        int((n % 5 == 0) != is_held_out) for n, is_held_out in zip(ids, held_out)
    ]
    labels = pa.table(
        {"doc_id": [*ids, None, 999, -7], "toxic": [*noisy_labels, 1, 1, None]}
    )
    docs = add_dirty_data(
        make_documents_df(
            spark, [*((n, make_text(n)) for n in ids), *EDGE_CASE_TEXTS.items()]
        )
    )
    data_dir = data_folder(documents=docs, labels=spark.createDataFrame(labels))
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert [scored[n].held_out for n in ids] == held_out
    assert sorted(n for n, row in scored.items() if row.predicted) == [
        *range(0, 400, 5)
    ]


def test_single_class_labels_return_default_model(spark):
    labels = spark.sql("SELECT 1L AS doc_id, 1 AS toxic")
    assert (
        fit_toxicity(make_documents_df(spark, [(1, make_prose(1, 9))]), labels)
        == ToxicityModel()
    )
