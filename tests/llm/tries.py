"""Pure-Python reference implementation of the conversation prefix trie."""

import hashlib
from collections import Counter, defaultdict


def group_conversation_turns(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [entry[2:] for entry in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(path[:-1] for path in members if path)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for path in sorted(members, key=len, reverse=True):
        leaf_counts[path] += not child_counts[path]
        if path:
            saved_bytes[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
            leaf_counts[path[:-1]] += leaf_counts[path]
            saved_bytes[path[:-1]] += saved_bytes[path]
    rows = []
    for path, conv_ids in members.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(path)
        )
        node = (
            conv_ids[0],
            len(path),
            members[path[:-1]][0] if path else None,
            len(conv_ids),
        )
        aggregates = child_counts[path], leaf_counts[path], saved_bytes[path]
        rows.append(
            (*node, *aggregates, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return sorted(rows, key=lambda row: row[:2])
