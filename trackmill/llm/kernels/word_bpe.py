"""A byte-level BPE tokenizer with end-of-word suffixes that encodes each distinct word once per batch."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from trackmill.llm.kernels.merges import Merges
from trackmill.llm.kernels.ragged import flatten_bytes, pack_ids
from trackmill.llm.kernels.transducer import Transducer

# The supported preprocessing config. Words never span whitespace, so texts can be split on it first.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Characters whose category, casing and composition are the same in all Unicode versions. The
# apostrophe is excluded because the word it belongs to depends on the characters that follow.
_PLAIN = r"^[!-&(-~\x{C0}-\x{12F}\x{131}-\x{17F}\x{410}-\x{44F}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}]*$"
_IS_LETTER = np.array([chr(code_point).isalpha() for code_point in range(0x9FA5 + 1)])


class WordBpe:
    """A tokenizer that matches the output of the `tokenizers` library for the same tokenizer JSON."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        characters = _byte_characters()
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._inner_ids = np.array([vocabulary[character] for character in characters])
        self._last_ids = np.array(
            [
                vocabulary[character + model["end_of_word_suffix"]]
                for character in characters
            ]
        )
        self._merges = Merges(
            np.array(
                [
                    [vocabulary[token] for token in (a, b, a + b)]
                    for a, b in model["merges"]
                ]
            )
        )
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self.special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )
        self._special = (
            "|".join(map(regex.escape, sorted(self.special_ids, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(_WORD), "removed", invert=True)

    def count_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words in `texts` and their counts."""
        chunks, counts = pc.value_counts(
            pc.ascii_split_whitespace(texts).flatten()
        ).flatten()
        words = self._words_of(chunks)
        dict_encoded = words.flatten().dictionary_encode()
        weights = np.repeat(counts.to_numpy(), words.value_lengths())
        return dict_encoded.dictionary, np.bincount(
            dict_encoded.indices, weights
        ).astype(np.int64)

    def encode(self, texts: pa.Array, lexicon: Transducer) -> pa.Array:
        """Encode each text as packed token ids."""

        def encode_words(words: pa.Array) -> pa.Array:
            ids = pack_ids(*lexicon.look_up(*flatten_bytes(words)))
            is_unknown = pc.equal(pc.binary_length(ids), 0)
            return pc.replace_with_mask(
                ids, is_unknown, pack_ids(*self.merge(words.filter(is_unknown)))
            )

        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        return _encode_and_concatenate(
            chunks,
            lambda unique_chunks: _encode_and_concatenate(
                self._words_of(unique_chunks), encode_words
            ),
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words using only the BPE merge rules, returning token ids and per-word offsets."""
        data, offsets = flatten_bytes(words)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._last_ids[data[offsets[1:] - 1]]
        return self._merges.apply(symbols, offsets)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row into space-separated tokens, skipping out-of-vocabulary ids."""
        data, offsets = flatten_bytes(packed_ids)
        ids = data.view("<u4")
        oov_indices = np.flatnonzero(ids >= len(self._tokens))
        offsets = offsets // 4 - np.searchsorted(oov_indices, offsets // 4)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(np.delete(ids, oov_indices))
            ),
            " ",
        )

    def _words_of(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks into words: vectorized for plain chunks, otherwise using the `tokenizers` Unicode tables."""
        is_plain = pc.and_not(
            pc.match_substring_regex(chunks, _PLAIN),
            pc.match_substring_regex(chunks, self._special),
        )
        plain_words = _split_plain(chunks.filter(is_plain))
        fallback_words = [
            self._words_of_any(chunk)
            for chunk in chunks.filter(pc.invert(is_plain)).to_pylist()
        ]
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_words, pa.array(fallback_words, plain_words.type)]
        ).take(indices)

    def _words_of_any(self, chunk: str) -> list[str]:
        words = []
        for part in regex.split(f"({self._special})", chunk):
            if part in self.special_ids:
                words.append(part)
            else:
                words += (
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                )
        return words


def _split_plain(chunks: pa.Array) -> pa.ListArray:
    """Lowercase plain chunks and split them into runs of letters, single digits and runs of other characters."""
    data, offsets = flatten_bytes(pc.utf8_lower(chunks))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_letter = _IS_LETTER.take(code_points)
    is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
    split_points = (
        np.flatnonzero((is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1])
        + 1
    )
    character_starts = np.flatnonzero(data >> 6 != 2)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[character_starts[split_points]] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(boundaries.searchsorted(offsets), words)


def _encode_and_concatenate(
    lists: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct item once, then concatenate the results within each list."""
    items = lists.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lists.offsets, encode(items.dictionary).take(items.indices)
        ),
        b"",
    )


def _byte_characters() -> list[str]:
    """Map printable Latin-1 bytes other than space to themselves, and the rest to code points from U+0100."""
    spare_code_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(spare_code_points))
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        config["normalizer"] != {"type": "Sequence", "normalizers": _NORMALIZERS}
        or config["pre_tokenizer"]
        != {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        or config["decoder"]
        or not model.get("end_of_word_suffix")
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only lower-casing byte-level BPE with word ends is supported."
        )
