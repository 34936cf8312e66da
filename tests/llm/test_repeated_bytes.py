import numpy as np
import pytest

from cadence.llm.repeated_bytes import remove_repeated_bytes
from cadence.llm.suffixes import suffix_array
from tests.llm.made_up import prose


@pytest.mark.parametrize(("size", "letters"), [(1, 1), (60, 1), (300, 2), (2000, 4)])
def test_suffix_array_is_sorted(size, letters):
    text = np.append(np.random.default_rng(size).integers(97, 97 + letters, size), 255).astype(np.uint8)
    whole = text.tobytes()
    assert suffix_array(text, size + 8).tolist() == sorted(range(len(text)), key=lambda i: whole[i:])
    wanted = np.arange(len(text)) % 5 == 0
    found = suffix_array(text, size + 8, wanted)
    assert found[wanted[found]].tolist() == sorted(np.flatnonzero(wanted).tolist(), key=lambda i: whole[i:])


def brute_force(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = [False] * len(data)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                covered[at : at + length] = [True] * length
            seen.add(data[at : at + length])
        out[i] = (len(data), bytes(b for b, c in zip(data, covered, strict=True) if not c))
    return out


@pytest.mark.parametrize("crowd", [4096, 1])
def test_removes_what_brute_force_removes(documents, crowd):
    shared, other = prose(40, 1), prose(60, 2, "äöüßabc")
    texts = [
        prose(80, 3) + shared + prose(30, 4),
        None,
        "",
        shared,
        shared[:99],
        other + other,
        "la " * 400,
        *[prose(5, 10 + i) + shared[i : 150 + 3 * i] + prose(5, 30 + i) for i in range(12)],
        "x" + other[7:190] + "y",
        other + other,
    ]
    found = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in remove_repeated_bytes(documents(texts), crowd=crowd).collect()}
    assert found == brute_force(texts, 100)


def test_empty_table(documents):
    assert remove_repeated_bytes(documents(["a"]).limit(0)).count() == 0
