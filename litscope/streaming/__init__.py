"""Incremental jobs. Each invocation processes the input that arrived since the previous one, then exits.

No job sets a watermark, because records can arrive months late and must not be dropped. Each job stores
its checkpoint next to its output so that the two are moved or deleted together.
"""
