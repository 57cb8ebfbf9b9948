FROM (VALUES (DATE '2026-01-01', 1), (DATE '2026-02-01', 2), (DATE '2026-03-01', 3))
    months(target, ahead)
