"""Column expressions: metric names, label sets, exposition text, push paths and time buckets."""
