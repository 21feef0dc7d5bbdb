"""Line merging on hand-built pieces."""

from __future__ import annotations

from terralayer.plans.rail_water import merge_pieces


def test_two_pieces_sharing_an_end_merge_with_reversal():
    a = [(0, 0), (1, 0), (2, 0)]
    b = [(4, 0), (3, 0), (2, 0)]
    assert merge_pieces([a, b]) == [[(0, 0), (1, 0), (2, 0), (3, 0), (4, 0)]]


def test_three_ends_stay_broken():
    a = [(0, 0), (1, 0)]
    b = [(1, 0), (2, 0)]
    c = [(1, 0), (1, 1)]
    assert len(merge_pieces([a, b, c])) == 3


def test_chain_of_three_and_a_passing_piece():
    a = [(0, 0), (1, 0)]
    b = [(1, 0), (2, 0)]
    c = [(2, 0), (3, 0)]
    assert merge_pieces([a, b, c]) == [[(0, 0), (1, 0), (2, 0), (3, 0)]]
    # A piece passing through the meeting point keeps it a break.
    d = [(1, -1), (1, 0), (1, 1)]
    assert len(merge_pieces([a, b, d])) == 3
    # So does one that passes between its own corners.
    assert len(merge_pieces([a, b, [(1, -1), (1, 1)]])) == 3
