"""Made-up prose for tests: random words of random letters, repeatable by seed."""

import random


def prose(words, seed, letters="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(words))
