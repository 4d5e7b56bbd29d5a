import random

import pytest

SYLLABLES = ("an", "th", "er", "on", "in", "sh", "ou", "re", "ble", "ti")


@pytest.fixture
def prose():
    """A function that returns so many invented words, never the same ones twice."""
    draw = random.Random(17)
    return lambda words: " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(2, 5))) for _ in range(words))
