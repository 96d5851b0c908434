-- uses: sheet_features
SELECT product_id, cores, min_freq, max_freq, tdp_w, ram_gb, cpu_benchmark, gpu_benchmark, single_core_benchmark,
    cpu_label, gpu_label
FROM sheet_features WHERE has_sheet
