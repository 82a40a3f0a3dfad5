"""Sort keys that order IDs by length and then lexicographically, so ``20`` sorts before ``100``."""


def id_sort_key(column: str) -> str:
    """Build a struct sort key for an ID. Its ``id`` field holds the original value."""
    return f"named_struct('length', length({column}), 'id', {column})"


def pack_ids(*columns: str) -> str:
    """Encode IDs as one order-preserving string, which is much faster to join and group on than a struct.

    Each ID is prefixed with its length, which is itself prefixed with its digit count: ``20`` becomes ``1220``.
    """
    parts = [
        f"length(string(length({column}))), length({column}), {column}"
        for column in columns
    ]
    return f"concat({', '.join(parts)})"


def first_id(packed: str) -> str:
    """Extract the first ID from a string encoded by ``pack_ids``."""
    return f"substr({packed}, {_first_id_position(packed)}, {_length(packed)})"


def second_id(packed: str) -> str:
    """Extract the second ID from a string encoded by ``pack_ids``."""
    return first_id(
        f"substr({packed}, {_first_id_position(packed)} + {_length(packed)})"
    )


def _first_id_position(packed: str) -> str:
    return f"int(left({packed}, 1)) + 2"


def _length(packed: str) -> str:
    return f"int(substr({packed}, 2, int(left({packed}, 1))))"
