"""Batch stages that read from and write to storage. Each reads only the persisted output of upstream stages."""
