SELECT stream, role, segment_no, mark, seqs FROM all_seg
