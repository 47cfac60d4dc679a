"""Tables maintained incrementally from deliveries (batches of feed rows), without a full rebuild.

Each class merges one delivery at a time and is idempotent per delivery id. The accompanying job
function updates the table with all of a book's unprocessed rows.
"""
