"""Word hashes and random numbers from hashes, for work inside Python tasks."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from saleslake.llm.common import WORD

WORDS = re.compile(WORD)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; equal inputs give equal outputs everywhere."""
    x = x + MULTIPLIER
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1) from scrambled values."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def word_hashes(text: str) -> np.ndarray:
    found = WORDS.findall(text)
    return pd.util.hash_array(np.array(found, dtype=object), categorize=False) if found else np.zeros(0, np.uint64)


def shingle_hashes(text: str, width: int = 5) -> np.ndarray:
    """One hash for each run of ``width`` words; a shorter text is one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    n = max(len(hashes) - width + 1, 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(width, len(hashes))):
        total = total * MULTIPLIER + hashes[i : i + n]
    return mix(total)


def batches_of_texts(texts, limit: int = 1_000_000):
    """Consecutive texts of about ``limit`` characters together; a longer text comes alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def shingles_of_texts(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of several texts at once, and the number of the text each belongs to."""
    words = [WORDS.findall(t) for t in texts]
    sizes = np.array([len(w) for w in words])
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    flat = np.array([x for w in words for x in w], dtype=object)
    if len(flat) < width:
        hashes, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    else:
        hashes = pd.util.hash_array(flat, categorize=False)
        owner = np.repeat(np.arange(len(texts)), sizes)
        n = len(hashes) - width + 1
        total = np.zeros(n, np.uint64)
        for i in range(width):
            total = total * MULTIPLIER + hashes[i : i + n]
        whole = owner[:n] == owner[width - 1 :]
        hashes, owners = mix(total[whole]), owner[:n][whole]
    if len(short):
        hashes = np.concatenate([hashes, *[shingle_hashes(texts[i], width) for i in short]])
        owners = np.concatenate([owners, short])
    return hashes, owners
