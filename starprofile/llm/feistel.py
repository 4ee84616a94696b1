"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from starprofile.llm.columns import bind_once

_NUM_ROUNDS = 10


def place(value: Column, low: Column | int, size: Column | int) -> Column:
    """Build the struct for one mixed-radix digit with the range ``[low, low + size)``."""
    fields = {"value": value, "low": low, "size": size}
    return F.struct(
        *(F.lit(field).cast("long").alias(name) for name, field in fields.items())
    )


def permute(places: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Encrypt an array of two or more :func:`place` digits, keeping each within its range.

    This is an alternating Feistel network: each round adds a keystream to one half of the digits,
    derived with SHA-256 from the key, the tweak, the ranges and the other half. Every round is
    invertible, so distinct inputs never collide. Set ``inverse`` to decrypt.
    """
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())
    rounds, sign = (
        (range(_NUM_ROUNDS)[::-1], -1) if inverse else (range(_NUM_ROUNDS), 1)
    )

    def apply_network(places: Column) -> Column:
        def apply_round(digits: Column, round_idx: Column) -> Column:
            def in_active_half(i: Column) -> Column:
                return (2 * i < F.size(places)) == (round_idx % 2 == 0)

            def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
                keystream = F.conv(
                    F.sha2(F.concat_ws("|", seed, i), 256).substr(1, 14), 16, 10
                )
                shifted = F.pmod(
                    digit + sign * keystream.cast("long"), places[i]["size"]
                )
                return F.when(in_active_half(i), shifted).otherwise(digit)

            round_inputs = (
                places["low"],
                places["size"],
                F.filter(digits, lambda _, i: ~in_active_half(i)),
            )
            message = F.concat(*round_inputs).cast("array<string>")
            return bind_once(
                F.sha2(F.concat_ws("|", key_digest, tweak, round_idx, message), 256),
                lambda seed: F.transform(
                    digits, lambda digit, i: shift_digit(seed, digit, i)
                ),
            )

        digits = F.transform(places, lambda x: x["value"] - x["low"])
        permuted = F.aggregate(F.lit(list(rounds)), digits, apply_round)
        return F.zip_with(permuted, places["low"], lambda digit, low: digit + low)

    return bind_once(places, apply_network)
