"""Token ids of texts, as the library of a tokenizer file gives them."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np

Encode = Callable[[str], np.ndarray]

#: How byte-level tokenizers split a text before they merge bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_ranks(tokens: dict[str, int]) -> dict[bytes, int]:
    """Tokens of a byte-level vocabulary as bytes; bytes that don't print are written as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): number for token, number in tokens.items()}


def _merges_in_order(settings: dict) -> bool:
    """Whether a tokenizer does nothing but merge bytes, and its numbers tell the order of merges."""
    model, split = settings["model"], settings["pre_tokenizer"] or {}
    if (settings["normalizer"] or model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges")
            or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True)):
        return False
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    numbers = [model["vocab"]["".join(pair)] for pair in pairs]
    return numbers == sorted(set(numbers)) and len(model["vocab"]) - len(numbers) in (256, 257)


def _json_encoder(tokenizer_file: str) -> Encode:
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def plainly(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    if not _merges_in_order(settings):
        return plainly
    added = tokenizer.get_added_tokens_decoder()
    if any(t.lstrip or t.rstrip or t.single_word or not t.special for t in added.values()):
        return plainly
    special = {t.content: number for number, t in added.items()}
    ranks = _byte_ranks({t: n for t, n in settings["model"]["vocab"].items() if t not in special})
    quick = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space that is too long for its pattern
            return plainly(text)

    return encode


def _model_encoder(tokenizer_file: str) -> Encode:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=tokenizer_file)
    return lambda text: np.array(processor.encode(text), dtype=np.uint32)


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encode:
    """A function from a text to its token ids, without added tokens, truncation or padding.

    Takes a ``.json`` file of ``tokenizers`` or a ``.model`` file of ``sentencepiece``.  Strings of special tokens
    inside a text are read as the library does by default.  Plain byte-level files are run by ``tiktoken``, which gives
    the same ids in a fraction of the time.  Nothing of the texts is remembered, so a Python worker that keeps the
    encoder between tasks doesn't grow.
    """
    return _model_encoder(tokenizer_file) if tokenizer_file.endswith(".model") else _json_encoder(tokenizer_file)
