"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark expressions."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from slopewise.llm.expressions import let

N_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network whose two halves are the digits at even and odd positions.

    Each round adds a SHA-256 keystream derived from one half to the other half, digit by digit.
    This is invertible for any keystream, so distinct inputs never collide. Each ``domain`` has an
    independent permutation, and ``inverse`` reverses it.
    """

    key: str = field(repr=False)
    domain: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Apply the keyed permutation to an array of digits, each less than its radix."""
        subkey = hashlib.sha256(f"{self.domain}:{self.key}".encode()).hexdigest()
        first_round, last_round, sign = (
            (N_ROUNDS, 1, -1) if self.inverse else (1, N_ROUNDS, 1)
        )

        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(state, lambda _, pos: (pos + round_num) % 2 == 1)
            message = (
                round_num,
                radices.cast("array<string>"),
                fixed_half.cast("array<string>"),
            )

            def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
                keystream = F.sha2(F.concat_ws(",", seed, pos), 256)
                offset = F.conv(F.substring(keystream, 1, 15), 16, 10).cast("bigint")
                shifted = F.pmod(digit + sign * offset, radices[pos]).cast("int")
                return F.when((pos + round_num) % 2 == 0, shifted).otherwise(digit)

            return let(
                F.sha2(F.concat_ws(",", F.lit(subkey), *message), 256),
                lambda seed: F.transform(
                    state, lambda digit, pos: shift_digit(seed, digit, pos)
                ),
            )

        rounds = F.sequence(F.lit(first_round), F.lit(last_round))
        return F.aggregate(rounds, digits.cast("array<int>"), apply_round)

    def permute_text(self, text: Column, alphabets: Sequence[str]) -> Column:
        """Apply the permutation to text, preserving its format.

        Each character maps to one in the same alphabet. Characters in no alphabet are unchanged.
        """

        def find_alphabet(character: Column) -> Column:
            matches = (
                F.when(F.lit(alphabet).contains(character), alphabet)
                for alphabet in alphabets
            )
            return F.coalesce(*matches, character)

        def substitute_chars(char_alphabets: Column) -> Column:
            digits = F.zip_with(
                char_alphabets,
                F.split(text, ""),
                lambda alphabet, c: F.position(c, alphabet) - 1,
            )
            radices = F.transform(char_alphabets, lambda alphabet: F.length(alphabet))
            permuted = let(
                radices, lambda bound_radices: self.permute(digits, bound_radices)
            )
            chars = F.zip_with(
                char_alphabets,
                permuted,
                lambda alphabet, d: F.substr(alphabet, d + 1, F.lit(1)),
            )
            return F.array_join(chars, "")

        return let(F.transform(F.split(text, ""), find_alphabet), substitute_chars)
