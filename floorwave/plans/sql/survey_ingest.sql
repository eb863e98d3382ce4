$dump_samples
