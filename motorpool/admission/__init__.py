"""Accept or reject a batch of requests as if applied sequentially, and write the accepted changes.

The entry point is :func:`motorpool.admission.journal.apply_requests`.
"""
