"""Reviews generated for tests: invented filler words, and signal words that carry the label."""

from __future__ import annotations

import random

FILLER = [f"mor{n}" for n in range(25)]
SIGNAL = {1: ["lumek", "soviri", "tandel"], 0: ["drogu", "kepash", "wurnt"]}


def labelled_texts(count: int = 60, seed: int = 12) -> list[tuple[str, int]]:
    """``count`` texts with alternating labels: two or three signal words of the label among filler."""
    pick = random.Random(seed)
    made = []
    for n in range(count):
        words = pick.choices(FILLER, k=pick.randint(6, 12)) + pick.sample(SIGNAL[n % 2], pick.randint(2, 3))
        pick.shuffle(words)
        made.append((" ".join(words), n % 2))
    return made
