-- First eleven-digit token of each schema-B contract's phone text.
SELECT cd_contrato,
       list_filter(list_transform(string_split(fones_cliente, '/'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                   lambda x: regexp_full_match(x, '[0-9]{11}'))[1] AS celular
FROM cadcontrato
