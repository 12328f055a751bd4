SELECT fisc_per, material, fisc_year, start_at, end_at, conv_full_case, conv_to_unit_case,
       incidence_rate_pc, concentrate_pc, excise_tax_pc, commodities_cogs_pc, conversion_cost_pc,
       total_cogs_pc
FROM period_end_costs
SEMI JOIN copa_items USING (fisc_per, material)
