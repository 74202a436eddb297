"""Readers and writers: payloads, the raw archive, snapshots, the warehouse and exports."""
