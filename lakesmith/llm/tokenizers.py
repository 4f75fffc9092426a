"""Read two kinds of public tokenizers and the bytes that their tokens stand for."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import sentencepiece
import tiktoken

#: How byte-level vocabularies cut texts before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Byte-level vocabularies write these bytes as themselves, and the others, in order, as U+0100 and on.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SPACE_MARK = "▁"


class Tokens:
    """A tokenizer's function from texts to token ids, and the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.sizes = np.array([len(s) for s in spelled])
        self.spaced = np.array([s.startswith(b" ") for s in spelled])


def byte_level_tokens(path: str) -> Tokens:
    """A byte-level vocabulary saved as JSON, whose ids are in the order of its merges.

    Its special tokens have no merges, so their strings in texts are plain text."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    hidden = [b for b in range(256) if b not in set(PRINTED)]
    letters = {chr(b): b for b in PRINTED} | {chr(256 + k): b for k, b in enumerate(hidden)}
    merged = {"".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]}
    ids = {bytes(letters[c] for c in token): n for token, n in model["vocab"].items() if len(token) == 1 or token in merged}
    if sorted(ids.values()) != list(range(len(ids))):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={})
    return Tokens(lambda texts: [encoding.encode_ordinary(text) for text in texts], sorted(ids, key=ids.get))


def piece_tokens(path: str) -> Tokens:
    """A piece vocabulary with byte fallback; it puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelled = []
    for n in range(model.get_piece_size()):
        piece = model.id_to_piece(n)
        spelled.append(bytes([int(piece[3:-1], 16)]) if model.is_byte(n) else piece.replace(SPACE_MARK, " ").encode())
    return Tokens(lambda texts: model.encode(texts, num_threads=1), spelled)
