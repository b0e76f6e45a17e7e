"""Structured Streaming jobs that process input files incrementally.

Each job processes all available files and then returns its result. Rerunning it with the same
`output_dir` resumes from the checkpoint there, with exactly-once semantics. If the session sets
`spark.txforge.triggerInterval` (e.g. "1 minute"), the job instead polls for new files at that
interval until its query is stopped.

Data can arrive months late and late rows must not be dropped, so the jobs set no watermark.
State therefore grows with the data and is stored in RocksDB or in tables rather than on the heap.
State keys are prefixed with the time, so each delivery touches a narrow key range in the store.
"""
