"""Text to token ids with a given tokenizer file, encoding each distinct word once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from edulake.llm.common import kept_by_worker

END_ID = (0).to_bytes(4, "little")
# Words that a worker remembers before it forgets all but those of its latest texts.
REMEMBERED = 500_000
_WORD_START = re.compile(r" (?=\S)")
# White space next to white space, line breaks alone excepted.
_SPACE = r"\t\x0B-\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_MIXED_RUN = rf"[{_SPACE}][\n{_SPACE}]|\n[{_SPACE}]"


class WordEncoder:
    """Encode texts word by word.

    A tokenizer that splits text at white space before it merges gives a word
    the same ids in every text, so each distinct word of a batch is looked up
    once and its ids are dealt to its places.  With ``keeps_spaces`` the space
    before a word belongs to it.
    """

    def __init__(self, path: str, keeps_spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.space = " " if keeps_spaces else ""
        self.ids: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.marks = dict(zip(["", ".", ","], self._raw(["", ".", ","])))
        self.start, self.letters = self._plain_letters()
        # Most new words: letters that the rules keep together, and a mark that they split off.
        self.plain = re.compile(f"([{''.join(map(chr, self.letters))}]+)([.,]?)" if self.letters else r"(?!)")

    def _plain_letters(self) -> tuple[str, dict[int, str]]:
        """What the merges see before a plain word and for each Latin letter; only letters that the rules never split."""
        rules = self.tokenizer
        if not rules.pre_tokenizer or any(t.content.isalpha() for t in rules.get_added_tokens_decoder().values()):
            return "", {}

        def parts(word: str) -> list[str]:
            text = f"{self.space}{word},"
            text = rules.normalizer.normalize_str(text) if rules.normalizer else text
            return [part for part, _ in rules.pre_tokenizer.pre_tokenize_str(text)]

        start, letters = parts("aa")[0].removesuffix("aa"), {}
        for code in range(ord("A"), ord("ɏ") + 1):
            seen = parts(f"a{chr(code)}a") if chr(code).isalpha() else []
            if len(seen) == 2 and seen[0].startswith(start + "a") and seen[0].endswith("a"):
                letters[code] = seen[0][len(start) + 1:-1]
        return start, letters

    def _raw(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of new words; one that starts with a line break has no space before it."""
        others, known, tokenize = [], self.ids, self.model.tokenize
        for word in words:
            plain = self.plain.fullmatch(word)
            if not plain:
                others.append(word)
                continue
            stem, mark = plain.groups()
            ids = known.get(stem)
            if ids is None:
                ids = array("I", [t.id for t in tokenize(self.start + stem.translate(self.letters))]).tobytes()
            known[word] = ids + self.marks[mark] if mark else ids
        known.update(zip(others, self._raw([w if w[:1] == "\n" else self.space + w for w in others])))

    def _look_up(self, words: list[str]) -> list[bytes]:
        self._learn([w for w in words if w not in self.ids])
        found = [self.ids[w] for w in words]
        if len(self.ids) > REMEMBERED:
            self.ids = dict(zip(words, found))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; a null text has none."""
        whole = pa.array([t or "" for t in texts], pa.large_string())
        mixed = {}
        if self.space:
            # A space inside a run of white space belongs to the run, not to the next word.
            for k in np.flatnonzero(pc.match_substring_regex(whole, _MIXED_RUN).to_numpy(zero_copy_only=False)).tolist():
                head, *words = _WORD_START.split(texts[k])
                mixed[k] = self._raw([head])[0] + b"".join(map(dict(zip(kinds := list(set(words)), self._look_up(kinds))).get, words))
            whole = pc.replace_substring_regex(whole, r"(\n+)", r" \1")
        else:
            whole = pc.replace_substring(whole, "\n", " ")
        cut = pc.split_pattern(whole, " ")
        first = cut.offsets.to_numpy()
        words = cut.values.dictionary_encode()
        kinds = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        place = words.indices.to_numpy().copy()
        heads = [kinds[k] for k in place[first[:-1]]]
        place[first[:-1]] = len(kinds) + np.arange(len(texts))
        found = pa.array(self._look_up(kinds) + self._raw(heads), pa.large_binary()).take(pa.array(place))
        stops = np.frombuffer(found.buffers()[1], np.int64)[first].tolist()
        ids = memoryview(found.buffers()[2] or b"")
        return [mixed[k] if k in mixed else bytes(ids[a:b]) for k, (a, b) in enumerate(zip(stops, stops[1:]))]


@kept_by_worker(maxsize=4)
def word_encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    """One encoder per worker process and tokenizer."""
    return WordEncoder(path, keeps_spaces)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
