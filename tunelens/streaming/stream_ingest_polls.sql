-- The live producer publishes exactly what the batch producer does.
${ingest_polls}
