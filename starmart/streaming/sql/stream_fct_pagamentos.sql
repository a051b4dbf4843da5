-- uses: fct_pagamentos
SELECT * FROM fct_pagamentos
