"""Streaming jobs that incrementally update an output table as files arrive.

Late data is never dropped, so there are no watermarks; each job documents what bounds its state.
Results do not depend on how the rows are batched or ordered, and a job restarted with the same
output path resumes from its checkpoint.
"""
