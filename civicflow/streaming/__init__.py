"""Structured Streaming jobs: the change feed merged into request state as
it arrives, a live open-backlog count, hourly change windows, and daily
intake as landed pages arrive.  Every job checkpoints its progress, and
each micro-batch writes idempotently, so a restart resumes after the last
committed batch and a replayed batch changes nothing."""
