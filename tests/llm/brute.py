"""Plain versions of what the operators compute, for small tables."""


def smallest_reachable(size: int, links: list[tuple[int, int]]) -> list[int]:
    """Smallest node that each of the nodes 0 to ``size - 1`` reaches over ``links``."""
    root = list(range(size))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root
