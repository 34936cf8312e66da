import random

from cadence.llm.language import fit_on_documents, identify
from tests.llm.made_up import prose

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijklm", "cc": "бвгдежз"}


def test_learns_languages_and_handles_odd_texts(documents):
    rng = random.Random(1)
    langs = [rng.choice([*ALPHABETS]) for _ in range(300)]
    texts = [prose(rng.randint(5, 80), i, ALPHABETS[lang]) for i, lang in enumerate(langs)]
    model = fit_on_documents(documents(texts[:200], langs[:200]))
    odd = [None, "", "123 !?", "a"]
    found = sorted(identify(documents(texts[200:] + odd), model).collect(), key=lambda r: r.doc_id)
    assert sum(r.lang_pred == lang for r, lang in zip(found, langs[200:], strict=False)) >= 98
    assert [r.lang_pred for r in found[100:103]] == ["und"] * 3
    assert [r.accepted for r in found[100:103]] == [False] * 3
    assert found[103].lang_pred in ALPHABETS
    assert all(0 <= r.score <= 1 for r in found)


def test_without_labels_everything_is_undetermined(documents):
    docs = documents(["some text", None])
    assert {r.lang_pred for r in identify(docs, fit_on_documents(docs)).collect()} == {"und"}
    assert identify(docs.limit(0), fit_on_documents(docs.limit(0))).count() == 0
