"""Small made-up texts that the corpus tests share."""

from __future__ import annotations

import random

WORDS = ["the", "River", "runs", "über", "Straße", "été", "niño", "42", "stone's", "a", "of", "mill", "naïve", "日本", "grain", "price"]

# Invented personal data and junk, none of it real.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b", "x" * 3000, "9" * 3000, "\t\x0b\x0c\r", "no break   em", "🙂 🙂 🙂", "A.B-C_d",
    "write to jo.do+x@mail.example.com. or a@b.c_d@e.f", "a@b", "@@", "x@y..z", "1.2.3.4.5 256.1.1.1 001.002.003.004 1.2.3",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111", "call +1 (626) 555-1660 now, +12, +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    "+1.2.3.4 555 1234 and +4111111111111111", "iban DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432 or DE88370400440532013000",
    "amex card 378282246310005", "number 378282246310005", "same line\nsame line\nother\n \n \nsame line ", "a b c d e f g h " * 9,
]


def texts(n: int = 60, seed: int = 1) -> list[str | None]:
    """The odd texts, random ones, and copies of both with small changes."""
    rng = random.Random(seed)
    made = [" ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".", "\n"]) for _ in range(rng.randint(1, 200))) for _ in range(n)]
    near = [t + " more" for t in made[: n // 4]] + made[: n // 6]
    return ODD_TEXTS + made + near


def documents(spark, rows: list[str | None], sources: int = 3):
    data = [(k, t, f"host{k % sources}" if k % 7 else None) for k, t in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, source string").repartition(3)
