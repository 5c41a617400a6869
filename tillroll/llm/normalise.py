"""Text normalisation by the rules inside a piece model, with the source of every byte.

A piece model carries its rules as a compiled character map: a double-array trie
of byte strings and what each turns into. At each place the longest string that
the trie holds is replaced; all else stays. Spaces then become the letter that
pieces use for them. Along the way every byte of the result keeps the place in
the original text that it came from.
"""

from __future__ import annotations

import numpy as np

SPACE = "▁"
_SPACE_BYTES = len(SPACE.encode())

#: Field numbers in a piece model and in the rules inside it, as the format publishes them.
RULES_FIELD = 3
CHARACTER_MAP, DUMMY_PREFIX, FEWER_SPACES, ESCAPED_SPACES = 2, 3, 4, 5


def read_fields(message: bytes) -> dict[int, int | bytes]:
    """Numbers and byte strings of a protocol-buffer message by field number; the last one of a number counts."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            found[field] = number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            found[field] = message[at : at + size]
            at += size
    return found


class CharacterMap:
    """The longest string of a compiled character map at any place of a text."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self._texts = compiled[4 + size :]
        root = self._child(0)
        #: First bytes of all strings in the map: no other byte can begin one.
        self.first = np.array([self._enter(root, byte) is not None for byte in range(256)]) if size else np.zeros(256, bool)

    def _child(self, node: int) -> int:
        unit = self._units[node] if self._units else 0
        return node ^ ((unit >> 10) << ((unit & 512) >> 6))

    def _enter(self, children: int, byte: int) -> int | None:
        node = children ^ byte
        return node if node < len(self._units) and self._units[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Where the longest known string that begins at ``start`` ends, and what it turns into."""
        found, children = None, self._child(0)
        for at in range(start, len(text)):
            node = self._enter(children, text[at])
            if node is None:
                break
            children = self._child(node)
            if self._units[node] >> 8 & 1:
                found = at + 1, self._units[children] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self._texts[found[1] : self._texts.index(b"\0", found[1])]


class Normaliser:
    """Normalises texts by the rules of a piece model (its file as bytes)."""

    def __init__(self, model: bytes):
        rules = read_fields(read_fields(model).get(RULES_FIELD, b""))
        if not rules.get(ESCAPED_SPACES, 1):
            raise ValueError("the piece model keeps plain spaces, which its pieces cannot be told from")
        self._map = CharacterMap(rules.get(CHARACTER_MAP, b""))
        self._prefix = bool(rules.get(DUMMY_PREFIX, 1))
        self._fewer_spaces = bool(rules.get(FEWER_SPACES, 1))

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its UTF-8 bytes and for its end the place of its source in ``text``.

        Places are byte offsets. All bytes of a replacement come from the start
        of what was replaced; an empty text stays empty.
        """
        plain = text.encode()
        data, source = self._replaced(plain)
        spaces = data == 32
        if self._fewer_spaces:
            keep = ~spaces
            keep[1:] |= ~spaces[:-1]
            data, source, spaces = data[keep], source[keep], spaces[keep]
        if not (len(data) or plain and not self._fewer_spaces):
            return "", np.array([len(plain)])
        source = np.repeat(source, np.where(spaces, _SPACE_BYTES, 1))
        if self._prefix:
            source = np.concatenate((np.full(_SPACE_BYTES, source[0] if len(source) else 0), source))
        normal = SPACE * self._prefix + data.tobytes().decode().replace(" ", SPACE)
        if self._fewer_spaces:
            normal = normal.rstrip(SPACE)
            source = source[: len(normal.encode())]
        return normal, np.append(source, len(plain))

    def _replaced(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The bytes after the character map, each with the place that it came from."""
        data = np.frombuffer(text, np.uint8)
        source = np.arange(len(data))
        begins = np.flatnonzero(self._map.first[data])
        if not len(begins):
            return data, source
        bytes_of, places, done = [], [], 0
        for start in begins.tolist():
            if start < done or (found := self._map.longest(text, start)) is None:
                continue
            end, new = found
            bytes_of += [data[done:start], np.frombuffer(new, np.uint8)]
            places += [source[done:start], np.full(len(new), start)]
            done = end
        return np.concatenate([*bytes_of, data[done:]]), np.concatenate([*places, source[done:]])
