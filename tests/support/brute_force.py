"""Brute-force reference implementations of the algorithms that have no SQL definition."""

import numpy as np


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def exact_page_rank(nodes, edges, damping: float) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system for the fixed point."""
    node_index = {node: i for i, node in enumerate(nodes)}
    size = len(node_index)
    weights = np.zeros((size, size))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(size) - damping * transition, np.full(size, (1 - damping) / size)
    )
    return dict(zip(node_index, scores.tolist()))


def ridge_adjusted_means(cells, penalty: float) -> dict[int, float]:
    """Return adjusted subject means, solving the ridge normal equations for both factors jointly."""
    subject_index = {
        subject: i for i, subject in enumerate({cell[0] for cell in cells})
    }
    control_index = {
        control: i
        for i, control in enumerate({cell[1] for cell in cells}, len(subject_index))
    }
    global_mean = sum(cell[3] for cell in cells) / sum(cell[2] for cell in cells)
    matrix = penalty * np.eye(len(subject_index) + len(control_index))
    rhs = np.zeros(len(matrix))
    for subject, control, trials, total in cells:
        indices = [subject_index[subject], control_index[control]]
        matrix[np.ix_(indices, indices)] += trials
        rhs[indices] += total - trials * global_mean
    effects = np.linalg.solve(matrix, rhs)
    return {
        subject: float(global_mean + effects[i]) for subject, i in subject_index.items()
    }
